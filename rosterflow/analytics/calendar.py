"""Gap filling for time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(series: DataFrame, period_col: str) -> DataFrame:
    """Add a row of nulls for each integer ``period_col`` value missing between the minimum and the maximum.

    The series has one row per period, so its size is bounded by the date range and an unpartitioned window is safe.
    """
    gap_end = F.coalesce(
        F.lead(period_col).over(Window.orderBy(period_col)) - 1, period_col
    )
    filled = series.withColumn("_until", gap_end).withColumn(
        "_period", F.explode(F.sequence(period_col, "_until"))
    )
    is_original = F.col("_period") == F.col(period_col)
    values = (
        F.when(is_original, F.col(name)).alias(name)
        for name in series.columns
        if name != period_col
    )
    return filled.select(F.col("_period").alias(period_col), *values)
