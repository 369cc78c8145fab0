"""Strict JSON parsing and fixed-format JSON serialization.

``from_json`` accepts single quotes and coerces objects to strings, so documents are parsed as variants
instead. The variant parser accepts only standard JSON and preserves the type of every value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import ColumnOrName, as_column

# The closing quote is optional so that a truncated string is scanned once, not once per escaped quote.
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_VALUE = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _struct_of_variants(keys: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{key}: variant" for key in keys) + ">"


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote the numeric literals in JSON text so that ``1.50`` is preserved rather than parsed as ``1.5``."""
    text = as_column(text)
    may_contain_number = text.rlike(r"[:,\[]\s*+-?\d")
    return F.when(
        may_contain_number,
        F.regexp_replace(text, f"{_STRING}|{_NUMBER_VALUE}", '"$1$2"'),
    ).otherwise(text)


def parse_leading_object(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse ``keys`` from the leading JSON object into a struct of variants, or return null if there is no object."""
    return F.try_variant_get(F.try_parse_json(text), "$", _struct_of_variants(keys))


def parse_strict_object(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse like ``parse_leading_object``, but also return null if there is trailing content.

    The parser stops after the first value, so the text is wrapped in an array with its own hash appended as a
    sentinel. The sentinel is parsed as the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(
            sentinel_matches, F.try_variant_get(pair, "$[0]", _struct_of_variants(keys))
        )

    return F.transform(F.array(wrapped), extract_object)[0]


def _has_type(value: Column, *types: str) -> Column:
    return F.schema_of_variant(value).rlike(rf"\A(?:{'|'.join(types)})")


def is_scalar(value: Column) -> Column:
    """Check whether a variant is missing or a scalar (not an array or an object)."""
    return F.isnull(value) | ~_has_type(value, "ARRAY", "OBJECT")


def is_optional_string(value: Column) -> Column:
    """Check whether a variant is missing, null or a string."""
    return F.isnull(value) | _has_type(value, "VOID", "STRING")


def is_optional_scalar_list(value: Column) -> Column:
    """Check whether a variant is missing, null or an array of scalars."""
    return (
        F.isnull(value)
        | F.is_variant_null(value)
        | F.forall(value.try_cast("array<variant>"), is_scalar)
    )


def is_absent_or_list_of(value: Column, allowed: Iterable[str]) -> Column:
    """Check whether a variant is missing or an array containing only ``allowed`` values."""
    invalid_values = F.array_except(
        value.try_cast("array<string>"), F.lit(list(allowed))
    )
    return F.isnull(value) | (F.array_size(invalid_values) == 0)


def to_json_text(value: ColumnOrName) -> Column:
    """Serialize an array or a struct to JSON in the same format as ``to_json_document``."""
    return F.to_json(value, _WRITE_OPTIONS)


def to_json_document(*fields: ColumnOrName) -> Column:
    """Serialize the fields in order as single-line JSON, with explicit nulls and microsecond UTC timestamps."""
    return to_json_text(F.struct(*fields))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``to_json_document`` does. Avoids ``date_format``, which uses the session time zone."""
    return F.btrim(to_json_text(F.array(timestamp)), F.lit('["]'))
