"""Run plain Python functions inside Spark tasks, using Arrow to serialize the input and output rows.

Functions receive their input values in column order and return tuples that match the given schema.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limits how many rows of text are converted to Python objects at a time, regardless of the Arrow batch size.
_ROW_BATCH_SIZE = 256

Rows = Iterable[tuple]


def map_rows(rows: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``function`` to each input row, producing exactly one output row."""
    return flat_map_rows(rows, lambda *row: [function(*row)], schema)


def flat_map_rows(
    rows: DataFrame, function: Callable[..., Rows], schema: str
) -> DataFrame:
    """Apply ``function`` to each input row, producing zero or more output rows."""
    arrow_schema = _layout(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in _iter_tuples(batch)
            for result in function(*row)
        )
        while chunk := list(islice(results, _ROW_BATCH_SIZE)):
            yield from _table(chunk, arrow_schema).to_batches()

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``function`` to each group's rows, excluding the key column. Callers must ensure each group fits in memory."""
    arrow_schema = _layout(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: _table(function(_iter_tuples(group.drop(key))), arrow_schema),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[int, Rows, Rows], Rows],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each key and its rows from both inputs. Callers must ensure each cogroup fits in memory."""
    arrow_schema = _layout(schema)

    def process_cogroup(
        keys: tuple, left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        return _table(
            function(
                keys[0].as_py(),
                _iter_tuples(left_table.drop(key)),
                _iter_tuples(right_table.drop(key)),
            ),
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when one DataFrame is derived from the other.
    grouped = [
        df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(key)
        for df in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(process_cogroup, schema)


def _layout(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_tuples(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    for start in range(0, rows.num_rows, _ROW_BATCH_SIZE):
        yield from zip(
            *(
                column.to_pylist()
                for column in rows.slice(start, _ROW_BATCH_SIZE).columns
            ),
            strict=True,
        )


def _table(rows: Rows, arrow_schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow_schema)
    return pa.table(
        dict(zip(arrow_schema.names, columns, strict=True)), schema=arrow_schema
    )
