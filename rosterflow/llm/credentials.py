"""Detect secrets in text using three base regex patterns and formats learned from labelled credentials.

Base pattern matches are labelled by kind and used as training examples for the formats present in the corpus. Each
token is then scored by its likelihood ratio under a learned automaton versus ordinary text or random noise. This
detects the same formats even when no identifying keyword is present.
"""

import random
import re
import string
import warnings
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import text_or_empty
from rosterflow.llm.grammars import FormatAutomaton
from rosterflow.llm.tasks import flat_map_rows, map_rows
from rosterflow.llm.token_search import TokenSearch

# One pattern per credential kind. The ``secret`` group captures the credential; a finding spans the whole match.
BASE_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(?P<secret>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<secret>[0-9a-f]{24,})"),
}
_MIN_SECRET_LENGTH = 6
_MIN_EXAMPLES = 10
_FINDING = "struct<kind: string, start: int, end: int, bits: double>"

# Templates for the documented formats of well-known tokens. Placeholders have the form ``{alphabet length}``.
_PLACEHOLDER = re.compile(r"{(\w+) (\d+)}")
_ALPHABETS = {
    "digits": string.digits,
    "base32": string.ascii_uppercase + "234567",
    "letters": string.ascii_letters,
    "base62": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
}
PUBLISHED_FORMATS = {
    "aws_session": ("ASIA{base32 16}",),
    "github": ("ghp_{base62 36}", "gho_{base62 36}", "ghs_{base62 36}"),
    "gitlab": ("glpat-{url 20}",),
    "google": ("AIza{url 35}",),
    "hugging_face": ("hf_{letters 34}",),
    "jwt": ("eyJ{base62 17}.eyJ{url 24}.{url 43}",),
    "npm": ("npm_{base62 36}",),
    "slack": (
        "xoxb-{digits 11}-{digits 12}-{base62 24}",
        "xoxp-{digits 11}-{digits 12}-{base62 24}",
    ),
    "stripe": ("sk_live_{base62 24}", "sk_test_{base62 24}"),
}


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 500,
    max_characters: int = 250_000,
) -> dict[str, FormatAutomaton]:
    """Learn one automaton per credential kind from base matches, published formats and optional ``credentials``.

    ``credentials`` has ``kind`` and ``value`` columns; rows with a null kind or a null or empty value are dropped. Up
    to ``max_examples`` values of any length are sampled by hash for each kind. If their total length exceeds
    ``max_characters``, the longest are dropped, keeping at least ten. Kinds with fewer than ten examples would
    overgeneralize, so they are skipped with a warning.
    """

    def extract_examples(text: str) -> list[tuple[str, str]]:
        return [(kind, match["secret"]) for kind, match in _find_base_matches(text)]

    labelled = flat_map_rows(
        docs.select(F.make_valid_utf8(text_or_empty())),
        extract_examples,
        "kind string, value string",
    )
    if credentials is not None:
        labelled = labelled.union(
            credentials.select("kind", "value").dropna().where("value != ''")
        )
    # Keep one example per hash bucket to bound the sample without shuffling all values of a kind to one task.
    value_hash = F.xxhash64("value")
    sampled = labelled.groupBy("kind", F.pmod(value_hash, max_examples)).agg(
        F.min_by("value", value_hash).alias("value")
    )
    length_window = Window.partitionBy("kind").orderBy(F.length("value"), "value")
    is_required = F.row_number().over(length_window) <= _MIN_EXAMPLES
    flagged = sampled.withColumn(
        "fits",
        is_required | (F.sum(F.length("value")).over(length_window) <= max_characters),
    )
    examples = defaultdict(list, generate_format_examples(max_examples))
    for kind, value in flagged.where("fits").select("kind", "value").collect():
        examples[kind].append(value)
    if rare_kinds := sorted(
        kind for kind, values in examples.items() if len(values) < _MIN_EXAMPLES
    ):
        warnings.warn(
            f"Too few examples to learn the format of: {', '.join(rare_kinds)}",
            stacklevel=2,
        )
    return {
        kind: FormatAutomaton(values)
        for kind, values in examples.items()
        if kind not in rare_kinds
    }


def generate_format_examples(num_per_kind: int, seed: int = 0) -> dict[str, list[str]]:
    """Generate random strings in each published format. They are synthetic, not working credentials."""
    rng = random.Random(seed)

    def render(template: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
            template,
        )

    return {
        kind: [render(templates[i % len(templates)]) for i in range(num_per_kind)]
        for kind, templates in PUBLISHED_FORMATS.items()
    }


def scan_secrets(
    docs: DataFrame, formats: Mapping[str, FormatAutomaton], min_bits: float = 8.0
) -> DataFrame:
    """Scan each document for secrets and return its ``doc_id`` and ``findings``.

    A finding has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``bits``. Base pattern matches are always
    reported, with null ``bits``. Any other token is reported under the kind whose automaton outscores the baseline
    models by the largest margin, if that margin is at least ``min_bits``. Findings are sorted by start offset, then in
    ``BASE_PATTERNS`` order.

    Null or empty text has no findings, and long texts are not truncated. Duplicate rows and rows with a null ID are
    preserved. Empty input returns no rows. Other columns are ignored. No shuffle is required.
    """
    search = TokenSearch(formats, min_bits)

    def scan_document(doc_id: int | None, text: str) -> tuple:
        findings, matched_mask = [], bytearray(len(text))
        for kind, match in _find_base_matches(text):
            findings.append((kind, *match.span(), None))
            matched_mask[slice(*match.span("secret"))] = b"\1" * len(match["secret"])
        for kind, start, end, bits in search.tokens(text):
            if not all(matched_mask[start:end]):
                findings.append((f"like_{kind}", start, end, bits))
        return doc_id, sorted(findings, key=lambda finding: finding[1])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty())
    )
    return map_rows(texts, scan_document, f"doc_id bigint, findings array<{_FINDING}>")


def _find_base_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in BASE_PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match["secret"]) >= _MIN_SECRET_LENGTH
        )
