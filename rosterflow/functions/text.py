"""String helpers with the service's trim, blank and length semantics, which differ from Spark's ``trim`` and ``length``."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Form fields are trimmed of code points up to U+0020; chat messages are trimmed of all Unicode whitespace.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_BLANK = r"\A(?:[\x00-\x20]*+|\p{javaWhitespace}*+)\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def trim(text: ColumnOrName) -> Column:
    """Remove code points up to U+0020 from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def strip_white_space(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace, including no-break spaces, from both ends."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty after trimming, or only whitespace (excluding no-break spaces)."""
    return F.coalesce(as_column(text).rlike(_BLANK), F.lit(True))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the string, returning null if it is blank."""
    return F.when(~as_column(text).rlike(_BLANK), trim(text))


def split_trimmed(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty values, returning null if it is blank."""
    return F.array_remove(
        F.split(
            trim_to_null(text), r"(?:(?<![\x00-\x20])[\x00-\x20]++)?,[\x00-\x20]*+"
        ),
        "",
    )


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, where a code point above U+FFFF counts as two."""
    return F.length(F.regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", "..")).cast(
        "bigint"
    )


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the string contains any of the substrings."""
    return reduce(or_, map(as_column(text).contains, substrings))


def first_match(
    text: ColumnOrName, pattern: str, cues: Iterable[str], group: int = 0
) -> Column:
    """Extract a group from the first regex match, returning null if there is no match.

    Every match must contain one of the ``cues``. They act as a substring prefilter, which is far cheaper than the regex.
    """
    return F.nullif(
        F.regexp_extract(
            F.when(contains_any(text, cues), as_column(text)), pattern, group
        ),
        F.lit(""),
    )
