"""Extract the main text of web pages using site style trees (Yi, Liu and Li, KDD 2003).

All pages from a host are merged into one tree, where each node represents the elements at one DOM path. Nodes with the
same style and content across pages are boilerplate; nodes that vary are important. Both kinds of variation are measured
as entropy. The tree is a DataFrame with one row per node, built by aggregation, so it scales to hosts of any size.

Sibling paragraphs share a node, so each text block is also counted individually. Its *novelty* is its self-information
given its node, capped at one bit. A block that appears at that node on every page carries no information.

Ads and comments vary as much as articles do, and a single page has nothing to be compared with. Links, runs of comment
boxes, and elements explicitly marked up as boilerplate are therefore treated as unimportant regardless of entropy.
"""

import json
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import text_or_empty
from rosterflow.llm.dom import HEADINGS, PROSE, Block, Element, Page, parse_page
from rosterflow.llm.pruning import prune_boilerplate
from rosterflow.llm.tasks import map_rows
from rosterflow.operators.skew import skew_join
from rosterflow.sources.folders import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
)
_PAGE_STRUCTURE_SCHEMA = "layout bigint, nodes array<struct<path: bigint, style: bigint, content: bigint, blocks: array<bigint>>>"
# Weight, in pages, of the smoothing prior that a node is important.
_PRIOR_WEIGHT = 0.1
_SUBHEADINGS = HEADINGS - {"h1"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and blocks are joined by a single space.

    Null or empty HTML produces empty text, and long or malformed HTML is parsed in full. A page without a host is
    scored in isolation. Duplicate rows count once in the tree but are all preserved in the output, as are rows with a
    null id. Ties between equally important articles go to the outermost, then the first. Empty input returns no rows.
    Other columns are ignored.
    """
    host = F.lower(
        F.regexp_extract(F.make_valid_utf8(text_or_empty("url")), _HOST_PATTERN, 1)
    ).alias("host")
    source = F.make_valid_utf8(text_or_empty("html")).alias("html")
    structures = map_rows(
        pages.select(host, source), _extract_page_structure, _PAGE_STRUCTURE_SCHEMA
    )
    distinct_structures = materialize(structures.distinct())
    paths = (
        distinct_structures.select("layout", "nodes.path")
        .distinct()
        .withColumn("path", F.explode("path"))
    )
    scored_paths = skew_join(
        paths,
        materialize(_build_site_style_trees(distinct_structures)),
        ["path"],
        spread_by=["layout"],
        how="inner",
    )
    node = F.struct("path", "presentation", "content", "usual")
    layouts = scored_paths.groupBy("layout").agg(F.collect_list(node).alias("nodes"))

    input_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string").cast("binary"),
        host,
        source,
    )
    parsed_pages = map_rows(
        input_pages,
        _parse_page_row,
        "page_id bigint, url binary, layout bigint, page string",
    )
    enriched_pages = skew_join(
        parsed_pages, materialize(layouts), ["layout"], spread_by=["page_id", "url"]
    ).drop("layout")
    texts = map_rows(
        enriched_pages, _prune_page_row, "page_id bigint, url binary, text string"
    )
    return texts.withColumn("url", F.col("url").cast("string"))


def _build_site_style_trees(structures: DataFrame) -> DataFrame:
    """Compute style and content entropy for each node found on multiple pages, using its page count as the log base.

    ``usual`` maps the blocks shared by most of those pages to their novelty. Its size is at most twice the node's
    average number of blocks per page.
    """
    node_features = structures.select(F.inline("nodes")).unpivot(
        "path", ["style", "content"], "aspect", "value"
    )
    feature_counts = node_features.groupBy("path", "aspect", "value").count()

    def build_sum_sql(aspect: str, value_sql: str) -> str:
        return f"sum(if(aspect = '{aspect}', {value_sql}, 0))"

    def build_importance_sql(aspect: str) -> str:
        page_count = build_sum_sql(aspect, "count")
        entropy = f"1 - try_divide({build_sum_sql(aspect, 'count * ln(count)')}, {page_count} * ln({page_count}))"
        return f"CAST((({entropy}) * ({page_count} - 1) + {_PRIOR_WEIGHT}) / ({page_count} - 1 + {_PRIOR_WEIGHT}) AS FLOAT)"

    nodes = feature_counts.groupBy("path").agg(
        F.expr(build_importance_sql("style")).alias("presentation"),
        F.expr(build_importance_sql("content")).alias("content"),
        F.expr(build_sum_sql("content", "count")).alias("pages"),
    )
    nodes = materialize(nodes.dropna())
    blocks = structures.select(F.inline("nodes")).select(
        "path", F.explode("blocks").alias("block")
    )
    shared_blocks = skew_join(
        blocks.groupBy("path", "block").count().where("count > 1"),
        nodes,
        ["path"],
        spread_by=["block"],
    )
    novelty = F.log2((F.col("pages") + _PRIOR_WEIGHT) / F.col("count"))
    frequent_blocks = (
        shared_blocks.where(novelty < 1)
        .groupBy("path")
        .agg(F.collect_list(F.struct("block", novelty)).alias("usual"))
    )
    return nodes.join(frequent_blocks, "path", "left").withColumn(
        "usual", F.map_from_entries("usual")
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _block_hash(page: Page, block: Block) -> int:
    """Hash a block's text, ignoring digits in subheadings (such as comment counts)."""
    return _hash(
        re.sub(r"\d+", "", block.text)
        if page.elements[block.element].tag in _SUBHEADINGS
        else block.text
    )


def _compute_node_paths(site: str, page: Page) -> list[int]:
    """Return each element's path hash. Sibling paragraphs share one; other same-label siblings differ by position."""
    paths, sibling_counts = [_hash(site)], Counter()
    for parent, tag, label, _ in page.elements[1:]:
        sibling_counts[parent, label] += tag not in PROSE
        paths.append(_hash(f"{paths[parent]} {label} {sibling_counts[parent, label]}"))
    return paths


def _layout(paths: list[int]) -> int:
    """Hash the set of node paths into a layout key. Pages with the same key need the same part of their site's tree."""
    return _hash(str(sorted(set(paths))))


def _extract_page_structure(host: str, source: str) -> tuple:
    """Return a page's layout key and, for each node, hashes of its path, style (child labels), content and blocks."""
    page = parse_page(source)
    paths = _compute_node_paths(host or source, page)
    styles = defaultdict(list)
    contents = defaultdict(list)
    block_hashes = defaultdict(set)
    for element in page.elements[1:]:
        styles[paths[element.parent]].append(element.label)
    for block in page.blocks:
        contents[paths[block.element]].append(block.text)
        block_hashes[paths[block.element]].add(_block_hash(page, block))
    nodes = [
        (
            path,
            _hash(",".join(styles[path])),
            _hash(" ".join(contents[path])),
            sorted(block_hashes[path]),
        )
        for path in sorted(set(paths))
    ]
    return _layout(paths), nodes


def _parse_page_row(
    page_id: int | None, url: bytes | None, host: str, source: str
) -> tuple:
    page = parse_page(source)
    paths = _compute_node_paths(host or source, page)
    return page_id, url, _layout(paths), json.dumps([paths, *page], ensure_ascii=False)


def _prune_page_row(
    page_id: int | None, url: bytes | None, parsed: str, nodes: list[dict] | None
) -> tuple:
    paths, elements, blocks, title = json.loads(parsed)
    importance_by_path = {
        node["path"]: (node["presentation"], node["content"]) for node in nodes or ()
    }
    page = Page(
        [Element(*element) for element in elements],
        [Block(*block) for block in blocks],
        title,
    )
    novelty_by_block = {
        (node["path"], block): bits
        for node in nodes or ()
        for block, bits in node["usual"] or ()
    }
    novelty = [
        novelty_by_block.get((paths[block.element], _block_hash(page, block)), 1.0)
        for block in page.blocks
    ]
    return (
        page_id,
        url,
        prune_boilerplate(
            page, [importance_by_path.get(path, (1.0, 1.0)) for path in paths], novelty
        ),
    )
