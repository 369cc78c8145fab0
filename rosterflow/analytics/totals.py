"""Subtotal helpers. Rolled-up dimensions are labelled ``ALL``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "ALL"


def explode_with_total(label: Column) -> Column:
    """Emit each row twice, with its own label and with ``ALL``, so that grouping by the result includes a total."""
    return F.explode(F.array(label, F.lit(ALL)))
