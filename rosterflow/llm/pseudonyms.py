"""Replace PII in text with format-preserving pseudonyms.

Each validated value is mapped through a keyed permutation of all valid values of its format. The mapping is therefore
collision-free and consistent across documents and runs, without a lookup table.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.email_addresses import pseudonymise_address, find_address_spans
from rosterflow.llm.feistel import Feistel
from rosterflow.llm.personal_formats import PersonalFormat, build_personal_formats
from rosterflow.llm.tasks import map_rows

_SPAN_TYPE = "struct<kind: string, start: int, end: int>"
_PII_PREFILTER = re.compile(r"[0-9@:]")
# A match must not be part of a longer word or number, although a date may be followed by a time.
_BEFORE = r"(?<![A-Za-z0-9_])"
_AFTER = r"(?:(?![A-Za-z0-9_])|(?=T[0-9]{2}:))"

# (kind, start, end, pseudonym) of a matched value.
Replacement = tuple[str, int, int, str]


def pseudonymise(
    docs: DataFrame,
    cipher: Feistel,
    formats: Sequence[PersonalFormat] | None = None,
    include_emails: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text`` and pseudonym ``spans`` (``kind``, ``start``, ``end``).

    Email addresses are replaced first, then ``formats`` are matched between them. Invalid values, such as a card number
    with a bad check digit or 30 February, are left unchanged. Applying ``cipher.inverse()`` restores the text, with two
    caveats: dates and IPv6 addresses may come back in an equivalent notation, and the round trip can fail if a
    pseudonym forms another valid value with an adjacent number.

    Null text stays null with no spans, and long text is not truncated. Duplicate rows and rows with a null id are
    preserved. Empty input returns no rows. Other columns are ignored. No shuffle is required.
    """
    formats = list(formats or build_personal_formats())
    pattern = re.compile(
        f"{_BEFORE}(?:{'|'.join(f'({fmt.pattern})' for fmt in formats)}){_AFTER}"
    )

    def find_format_replacements(
        text: str, pos: int, endpos: int
    ) -> Iterator[Replacement]:
        """Yield valid matches. An invalid match may overlap a valid value, so retry shorter and later ones inside it."""
        match = pattern.search(text, pos, endpos)
        while match:
            kind, _, pseudonymise_value = formats[match.lastindex - 1]
            start, end = match.span()
            if pseudonym := pseudonymise_value(match[0], cipher):
                yield kind, start, end, pseudonym
                match = pattern.search(text, end, endpos)
            else:
                last_space = max(text.rfind(" ", start, end), start)
                match = pattern.match(text, start, last_space) or pattern.search(
                    text, start + 1, endpos
                )

    def find_replacements(text: str) -> Iterator[Replacement]:
        pos = 0
        for start, end in find_address_spans(text) if include_emails else ():
            yield from find_format_replacements(text, pos, start)
            yield "email", start, end, pseudonymise_address(text[start:end], cipher)
            pos = end
        yield from find_format_replacements(text, pos, len(text))

    def pseudonymise_row(doc_id: int | None, text: str | None) -> tuple:
        if not text or not _PII_PREFILTER.search(text):
            return doc_id, text, []
        parts, spans, pos, offset = [], [], 0, 0
        for kind, start, end, pseudonym in find_replacements(text):
            parts += text[pos:start], pseudonym
            spans.append((kind, start + offset, start + offset + len(pseudonym)))
            pos = end
            offset = offset + len(pseudonym) - (end - start)
        return doc_id, "".join([*parts, text[pos:]]), spans

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(F.col("text").cast("string"))
    )
    return map_rows(
        texts,
        pseudonymise_row,
        f"doc_id bigint, text string, spans array<{_SPAN_TYPE}>",
    )
