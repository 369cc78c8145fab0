"""Column expressions for text processing and for passing a caller's columns through an operator."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import fits_broadcast
from rosterflow.sources.folders import materialize

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8(col_name: str = "text") -> Column:
    """Encode the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def words(col_name: str = "text") -> Column:
    """Split the text column into words, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(col_name), F.lit(WORD), 0)


def word_count(col_name: str = "text") -> Column:
    """Count the words in the text column, returning 0 for null."""
    return F.size(words(col_name)).cast("bigint")


def pack_row(df: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """Pack the ``carry`` columns (default: all) into a ``row`` struct to avoid collisions with temporary columns."""
    col_names = df.columns if carry is None else carry
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in col_names)
    ).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``extra_cols``, which replace fields of the same name."""
    overridden = {name.lower() for name in extra_cols}
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in overridden
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def tie_break_hash(df: DataFrame) -> Column:
    """Hash all ``row`` fields except ``text``, to break ties between rows with equal sort keys."""
    field_names = [name for name in df.schema["row"].dataType.names if name != "text"]
    return F.xxhash64(
        F.to_json(
            F.array(
                F.lit(""), *(F.col("row")[name].cast("string") for name in field_names)
            )
        )
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in the single-column ``keys``. Shuffles ``df`` only if ``keys`` cannot be broadcast."""
    keys = materialize(keys.distinct())
    return df.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys.hint("shuffle_hash"),
        keys.columns,
        "anti",
    )


def large_array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large constant array, passed to Spark as a single JSON literal."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def count_at_most(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are <= ``value``, using binary search."""
    sorted_array = large_array_literal(sorted_values, element_type)
    steps = large_array_literal(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)
