"""A grammar for dates in free text, built from column expressions that find and parse three consecutive fields.

A field is a number, an ordinal day such as "twenty-second", or any other word, which may be a month name. The separator
between fields, such as a slash, the "nd" of "22nd" or "of", is called a *gap*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.learning.classifier import feature
from rosterflow.operators.extraction import EMAIL_MENTION_PATTERN
from rosterflow.operators.frames import with_column_no_pushdown

# Supported orders of year, month and day. Ties go to the first order that parses.
DATE_ORDERS = ("dmy", "mdy", "ymd")

# English ordinals for the days of the month.
_ORDINALS = """first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth fourteenth
    fifteenth sixteenth seventeenth eighteenth nineteenth twentieth""".split()
_DAY_WORDS = [
    *_ORDINALS,
    *(f"twenty-{word}" for word in _ORDINALS[:9]),
    "thirtieth",
    "thirty-first",
]
_DAY_SPELLINGS = sorted(
    {word.replace("-", separator) for word in _DAY_WORDS for separator in "- "}
)

_LETTER = r"[\p{L}\p{M}]"
_FILLER = rf"(?<=[0-9])(?:[年月日년월일]|(?:st|nd|rd|th|er|º)(?!{_LETTER}))|(?<!{_LETTER})(?:of|de|del|the)(?!{_LETTER})"
_COMPOUND_DAY = f"(?:twenty|thirty)[ -](?:{'|'.join(_ORDINALS[:9])})"
_GAP_AND_FIELD = (
    rf"((?:[^\p{{L}}\p{{M}}0-9]|{_FILLER})*+)([0-9]++|{_COMPOUND_DAY}|{_LETTER}++|\z)"
)
_WORDS_BEFORE, _WORDS_AFTER = 4, 3
_FIELDS = ("field0", "field1", "field2")


def extract_date_mentions(turns: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per window of three fields in which at least two are numbers or ordinal days.

    Each row has its position in the text (``place``), the non-numeric ``word`` if any, its ``shape`` (such as
    ``n/n/Y``), and context ``features`` from the surrounding words.
    """
    passthrough_cols = [name for name in turns.columns if name != "text"]
    normalized_text = F.lower(F.regexp_replace("text", EMAIL_MENTION_PATTERN, "@"))
    texts = with_column_no_pushdown(
        turns.where(F.col("text").rlike("[0-9]")), "text", normalized_text
    )
    gaps, fields = (
        F.regexp_extract_all("text", F.lit(_GAP_AND_FIELD), group) for group in (1, 2)
    )
    padding = F.array_repeat(F.lit(""), _WORDS_BEFORE)
    tokenized = texts.withColumns({"gaps": gaps, "fields": F.concat(padding, fields)})

    # Zip shifted copies of the field array to build a sliding window over the fields in linear time.
    before_cols = [f"before{n}" for n in range(_WORDS_BEFORE, 0, -1)]
    after_cols = [f"after{n}" for n in range(_WORDS_AFTER)]
    num_fields = F.array_size("gaps")
    shifted = [
        F.slice("fields", n, num_fields).alias(name)
        for n, name in enumerate([*before_cols, *_FIELDS, *after_cols], 1)
    ]
    shifted += [F.slice("gaps", n + 1, num_fields).alias(f"gap{n}") for n in (1, 2, 3)]
    positions = F.sequence(F.lit(1), num_fields).alias("place")
    trigrams = tokenized.select(
        *passthrough_cols, F.inline(F.arrays_zip(positions, *shifted))
    ).where("field2 != ''")
    candidates = trigrams.where(
        sum((_is_number(name) | _is_day_word(name)).cast("int") for name in _FIELDS)
        >= 2
    )
    mentions = candidates.withColumns({name: _day_as_number(name) for name in _FIELDS})

    with_masked_context = mentions.withColumns(
        {
            name: F.regexp_replace(name, "[0-9]+", "0")
            for name in before_cols + after_cols
        }
    )
    shape = F.concat(
        _field_type("field0"),
        F.trim("gap1"),
        _field_type("field1"),
        F.trim("gap2"),
        _field_type("field2"),
    )
    features = [
        feature("words before", "before2", "before1"),
        feature("word before", "before1"),
        feature("mark after", F.left(F.trim("gap3"), F.lit(1))),
        *(feature("somewhere before", name) for name in before_cols),
        *(feature("somewhere after", name) for name in after_cols),
    ]
    word = F.coalesce(
        *(F.when(~_is_number(name), F.col(name)) for name in _FIELDS)
    ).alias("word")
    return with_masked_context.select(
        *passthrough_cols,
        "place",
        *_FIELDS,
        word,
        shape.alias("shape"),
        F.array(*features).alias("features"),
    )


def parse_date_mention(order: str, month_from_word: Column, first_year: int) -> Column:
    """Format a mention as yyyy-MM-dd, or return null if its fields do not fit ``order``. The date is not validated.

    Two-digit years resolve to the 100-year window starting at ``first_year``.
    """
    year_col, month_col, day_col = (_FIELDS[order.index(part)] for part in "ymd")
    full_year = first_year + F.pmod(F.col(year_col).try_cast("int") - first_year, 100)
    return F.concat(
        F.when(_is_number(year_col, 4), F.col(year_col)).when(
            _is_number(year_col, 2), full_year.cast("string")
        ),
        F.lit("-"),
        F.lpad(
            F.when(_is_number(month_col, 1, 2), F.col(month_col)).when(
                ~_is_number(month_col), month_from_word
            ),
            2,
            "0",
        ),
        F.lit("-"),
        F.lpad(F.when(_is_number(day_col, 1, 2), F.col(day_col)), 2, "0"),
    )


def is_plausible(date: Column) -> Column:
    """Check whether a candidate date has a month from 1 to 12 and a day from 1 to 31."""
    return date.rlike("-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])")


def _is_number(col_name: str, *lengths: int) -> Column:
    """Check whether a field is numeric and has one of ``lengths``, if given. Fields contain only digits or no digits."""
    starts_with_digit = (F.col(col_name) >= "0") & (F.col(col_name) < chr(ord("9") + 1))
    return (
        starts_with_digit & F.octet_length(col_name).isin(*lengths)
        if lengths
        else starts_with_digit
    )


def _is_day_word(col_name: str) -> Column:
    return F.col(col_name).isin(_DAY_SPELLINGS)


def _field_type(col_name: str) -> Column:
    return (
        F.when(_is_number(col_name, 4), "Y")
        .when(_is_number(col_name), "n")
        .otherwise("w")
    )


def _day_as_number(col_name: str) -> Column:
    day = F.array_position(F.lit(_DAY_WORDS), F.translate(col_name, " ", "-"))
    return F.when(_is_day_word(col_name), day.cast("string")).otherwise(F.col(col_name))
