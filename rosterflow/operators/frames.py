"""DataFrame helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.functions.checks import Checks, first_matching_label, keep_rejection_or


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, and block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression at each reference, so a
    document would be parsed repeatedly. Filters on the output of a generator are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_code(df: DataFrame, checks: Checks) -> DataFrame:
    """Set ``code`` to the first matching check, or OK. Rows that are already rejected keep their code."""
    code = first_matching_label(checks)
    return with_column_no_pushdown(
        df, "code", keep_rejection_or(code) if "code" in df.columns else code
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows whose ``code`` is OK, dropping that column."""
    return df.where(F.col("code") == codes.OK).drop("code")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows whose ``code`` is not OK."""
    return df.where(F.col("code") != codes.OK)


def null_unless(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set the given columns to null in rows where the condition does not hold."""
    return df.withColumns({name: F.when(condition, F.col(name)) for name in columns})


def is_in_keys(name: str, keys: DataFrame) -> Column:
    """Return whether the named column's value occurs in a single-column DataFrame.

    Used as a filter, this is a semi join that Spark pushes down to the scans, so a large input is pruned to a few
    keys before any join or aggregate in its plan.
    """
    return F.col(name).isin(keys.dropna().distinct())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
