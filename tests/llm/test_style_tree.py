"""Tests for main-text extraction on pages with known article text. All sites and pages are synthetic."""

import html
import math
import re
import time
from collections import Counter

import pyarrow as pa
import pytest

from rosterflow.llm import dom, jobs, pruning, style_tree
from rosterflow.llm.dom import parse_page
from rosterflow.llm.pruning import prune_boilerplate
from rosterflow.llm.style_tree import extract_main_text
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import TextGenerator, sample_rows, table, with_clashing_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BOILERPLATE_TEXT = "We keep records of your visit and pass them to our partners. " * 6

# In the first seven templates, only repetition and structure identify boilerplate; no tag or class marks it.
TEMPLATES = {
    "divs": "<div class=a><div>Our motto</div></div><div class=b><h1>{title}</h1>{body}"
    "<div class=c>Tell a friend about us</div></div><div class=d><p>{fixed}</p></div>",
    "table": "<table><tr><td>{fixed}<tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{body}</table>",
    "split": "<p class=x>{fixed}</p><div id=w><div id=t><h1>{title}</h1></div><div id=u>{body}</div></div>"
    "<div>Hi</div>",
    "talk": "<div class=k><div class=m><h1>{title}</h1><div class=n>{body}</div></div><div class=o><h3>Your say</h3>"
    "{comments}</div></div><div class=p>{noise}</div>",
    "flat": "<div>{noise}</div><h1>{title}</h1><div class=n>{body}</div><div class=o>{comments}</div>"
    "<div>{noise}</div>",
    "sections": "<div><h1>{title}</h1>{sections}</div><div>{noise}</div>",
    "lines": "<div class=p>{noise}</div><div class=q><b>{title}</b><br>{lines}</div><div class=r>{fixed}</div>",
    "semantic": "<header><h1>Site</h1>{noise}</header><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{noise}</aside></article><section id=comments><article><p>{noise} {fixed}</article></section></main>",
    "named": '<form><div class="page has-sidebar"><div class=post><h1>{title}</h1><div class=adBox>{noise}</div>{body}'
    "<ul><li><a href=/x>{noise}</a></ul></div><div class=sidebar>{noise}</div></div></form>",
    "teasers": "<div><article><h2>{title}</h2>{body}</article><article><p>{noise}</article></div>"
    "<footer>{noise}</footer>",
    "wrapped": "<div class=sidebar-left><div><h1>{title}</h1>{body}</div><div id=comments>{comments}</div></div>",
    "qualified": '<div class=with-sidebar><article class="post category-social comments-open"><h2>{title}</h2>{body}'
    "</article><div class=sidebar>{noise}</div></div>",
    "logo": "<title>{title} | Site</title><h1><a href=/>Site</a></h1><div><h2>{title}</h2><div class=n>{body}</div>"
    "</div><div class=o><article><p>{noise}</article><article><p>{noise} {noise}</article></div>",
    "nested": "<article><h1>{title}</h1>{body}<section><article>{comments}</article></section></article>",
    "enveloped": "<article><h1>{title}</h1><article>{body}</article></article>",
    "appendices": "<div><h1>{title}</h1>{body}<div class=o><h3>4 Comments</h3>{comments}</div>"
    "<h3>Related stories</h3><p>{noise}</div>",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(table(rows, PAGES_SCHEMA))


def extract_single_page_text(source):
    page = parse_page(source)
    return prune_boilerplate(
        page, [(1.0, 1.0)] * len(page.elements), [1.0] * len(page.blocks)
    )


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article(source):
        inner_html = re.search("(?s)<article>(.*)</article>", source)[1]
        return " ".join(html.unescape(re.sub("<.*?>", " ", inner_html)).split())

    texts = [
        (page_id, url, extract_article(source))
        for page_id, url, source in sample_rows(data_root, "pages", *PAGES_SCHEMA.names)
    ]
    assert_same_rows(
        collect_tuples(jobs.page_texts(spark, str(data_root / "sf0.01"))),
        [(*row, len(row[2])) for row in texts],
    )


@pytest.mark.parametrize("pages_per_site", [2, 12])
def test_extracts_main_text_across_site_templates(large_scale_spark, pages_per_site):
    generator = TextGenerator(7)
    rows = []
    expected = []
    for site, template in TEMPLATES.items():
        for n in range(pages_per_site):
            title, paragraphs = generator.text(5), [
                *(generator.text(30) for _ in range(1 + n % 4)),
                "Thanks for reading.",
            ]
            body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            parts = {
                "title": title,
                "body": body,
                "noise": generator.text(6),
                "fixed": BOILERPLATE_TEXT,
            }
            parts["comments"] = "".join(
                f"<div class=s><p>{generator.text(40)}</p></div>" for _ in range(n % 5)
            )
            parts["sections"] = "".join(
                f"<section><p>{paragraph}</p></section>"
                for paragraph in paragraphs[:-1]
            )
            parts |= {
                "sections": f"{parts['sections']}<p>{paragraphs[-1]}",
                "lines": "<br>".join(paragraphs),
            }
            url = f"https://{site}.example/{n}"
            rows.append((n, url, template.format(**parts)))
            # The closing line counts as boilerplate whenever it is a separate block.
            expected.append(
                (url, " ".join([title, *paragraphs[: None if site == "lines" else -1]]))
            )
    assert_same_rows(
        collect_tuples(
            extract_main_text(make_pages_df(large_scale_spark, rows)), "url", "text"
        ),
        expected,
    )


def make_unmarked_site():
    """Return pages and expected articles for a site whose notice, table and comments need cross-page comparison to classify."""
    generator = TextGenerator(9)
    rows = []
    articles = []
    for n in range(10):
        title, *texts = (generator.text(count) for count in (5, 30, 30, 8, 25, 25))
        section_ids = "side-effects", "social-history", "search"
        sections = "".join(
            map(
                "<section id={0}><h2>{0}</h2><p>{1}</section>".format,
                section_ids,
                texts[2:],
            )
        )
        comments = "".join(f"<div><p>{generator.text(20)}</div>" for _ in range(n % 4))
        prices = f"<table><thead><tr><th>Year of purchase<th>Price<tbody><tr><td>2020<td>{n}</table>"
        body = f"<p>{texts[0]}<p>{BOILERPLATE_TEXT}<p>{texts[1]}{prices}{sections}<div><h3>{n} Yorum</h3>{comments}</div>"
        rows.append(
            (
                n,
                f"https://unmarked.example/{n}",
                f"<article><h1>{title}</h1>{body}</article>",
            )
        )
        section_texts = (
            f"{section_id} {text}" for section_id, text in zip(section_ids, texts[2:])
        )
        articles.append(
            (
                n,
                " ".join(
                    [
                        title,
                        *texts[:2],
                        f"Year of purchase Price 2020 {n}",
                        *section_texts,
                    ]
                ),
            )
        )
    return rows, articles


@pytest.mark.parametrize("with_word_lists", [True, False])
def test_removes_notices_and_comments_but_keeps_sections_and_headers(
    spark, monkeypatch, with_word_lists
):
    if not with_word_lists:
        monkeypatch.setattr(dom, "_FURNITURE_NAMES", frozenset())
        monkeypatch.setattr(dom, "_DOUBTFUL_NAMES", frozenset())
        monkeypatch.setattr(pruning, "_APPENDIX", re.compile("(?!)"))
    rows, articles = make_unmarked_site()
    assert_same_rows(
        collect_tuples(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        ),
        articles,
    )


def test_unmarked_boilerplate_is_not_removed_with_constant_entropies():
    assert all(
        BOILERPLATE_TEXT.strip() in extract_single_page_text(source)
        for _, _, source in make_unmarked_site()[0]
    )


def test_entropies_match_reference(spark):
    closing_lines = ["usual"] * 5 + ["rare", "rare", "once"]
    sources = [
        f"<div><p>{n}<p>{line}</div><ul><li>{line}</ul>"
        for n, line in enumerate(closing_lines)
    ]
    structures_df = spark.createDataFrame(
        [style_tree._extract_page_structure("host", source) for source in sources],
        style_tree._PAGE_STRUCTURE_SCHEMA,
    )
    tree = {
        row.path: row
        for row in style_tree._build_site_style_trees(structures_df).collect()
    }
    _, container, paragraphs, _, _, item = (
        tree[path]
        for path in style_tree._compute_node_paths("host", parse_page(sources[0]))
    )

    def reference_importance(values):
        entropy = -sum(
            count / 8 * math.log(count / 8, 8) for count in Counter(values).values()
        )
        return (7 * entropy + 0.1) / 7.1

    expected = (
        reference_importance(["p,p"] * 8),
        reference_importance(range(8)),
        reference_importance(closing_lines),
    )
    assert (container.presentation, paragraphs.content, item.content) == pytest.approx(
        expected, abs=1e-6
    )
    assert (
        paragraphs.usual
        == item.usual
        == pytest.approx({style_tree._hash("usual"): -math.log2(5 / 8.1)})
    )


def test_near_duplicates_keep_text_and_ties_select_first_article(spark):
    paragraphs = [TextGenerator(n).text(20) for n in range(5)]
    rows = [
        (
            n,
            "copies.example",
            f"<div><h1>Title</h1><p>{'<p>'.join(paragraphs)}<p>Edit {n}</div>",
        )
        for n in range(4)
    ]
    expected = [(n, f"Title {' '.join(paragraphs)} Edit {n}") for n in range(4)]
    assert_same_rows(
        collect_tuples(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        ),
        expected,
    )
    assert (
        extract_single_page_text("<article><p>one</article><article><p>two</article>")
        == "one"
    )


def test_template_is_learned_per_host_ignoring_duplicate_pages(spark):
    def make_page(story):
        return f"<div><h1>{story}</h1><p>More on {story}</p><div>Same words</div></div>"

    urls = [
        "http://A.example/1",
        "https://me@a.example:80?2",
        "http://b.example/1",
        "http://b.example/2",
        None,
        None,
    ]
    rows = zip(
        range(6), urls, map(make_page, ["one", "two", "one", "one", "one", "two"])
    )
    actual = collect_tuples(
        extract_main_text(make_pages_df(spark, rows)).orderBy("page_id"), "text"
    )
    assert ["Same words" in text for (text,) in actual] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>Fish &amp;amp; <b>chi</b>ps&#33; &lt;b&gt;<br>&#x1F600;",
            "Fish &amp; chips! <b> 😀",
        ),
        ("<P title='a > b'>one\n\t two<p>three</div></p>four", "one two three four"),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            "<p>1 < 2 > 0 <a href=x>see</a> it<span class=ad>buy <span>it</span> now</span>",
            "1 < 2 > 0 see it",
        ),
        (
            "<div hidden>no</div><div style='display: none'>no</div><p>yes<!-- never closed",
            "yes",
        ),
        ("<nav>only furniture</nav>", ""),
        (
            "<h1>C</h1><h2>Comments</h2><p>Use //<h2>Loops</h2><p>Use for",
            "C Comments Use // Loops Use for",
        ),
        ("<h1>Comments</h1><p>Use //", "Comments Use //"),
        ("just text &#" + "9" * 5000 + ";", "just text �"),
    ],
    ids=range(9),
)
def test_markup_edge_cases(source, text):
    assert extract_single_page_text(source) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        "<script ",
        "<p title='",
        "</b>",
        "<!--",
        "<div>x",
        "<h2>Comments",
    ],
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    extract_single_page_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows(spark):
    long_text = TextGenerator(8).text(200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<p>a"),
        *[(3, "x.example", "<p>b")] * 2,
        (4, "y", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_pages_df(spark, rows)).selectExpr(
            "*", "1 AS text", "2 AS layout"
        )
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(page_id, url, (source or "")[3:]) for page_id, url, source in rows],
    )


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
