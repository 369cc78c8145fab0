"""Write-audit-publish for member tables: a table is published only if it satisfies the database's constraints."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterflow.operators.audits import (
    audit_members,
    has_duplicate_keys,
    row_constraints,
)
from rosterflow.sources.folders import write_table
from rosterflow.sources.output import Output

_MAX_REPORTED_ROWS = 10


class ConstraintViolation(ValueError):
    """Raised when an entire write is rejected. The message lists the first violations; the table at ``path`` has all."""

    def __init__(self, violations: DataFrame, path: str):
        first_rows = violations.orderBy(violations.columns).take(_MAX_REPORTED_ROWS)
        details = "; ".join(
            " ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in first_rows
        )
        super().__init__(
            f"Nothing was published. {path} lists all {violations.count()} violations, beginning with {details}"
        )
        self.path = path


def publish_members(output: Output, name: str, members: DataFrame) -> DataFrame:
    """Write the named table, unless an earlier run did, and return it. Raise if any row violates a constraint.

    Null and length violations are counted during the write, then id and email uniqueness is checked on the written files,
    so rows are computed once and the audited data is what gets published. A rejected table stays at its staging path.
    """

    def write_and_audit(path: str) -> None:
        observation = Observation()
        violation_counts = (
            F.count_if(condition).alias(code)
            for code, condition in row_constraints().items()
        )
        write_table(members.observe(observation, *violation_counts), path)
        staged = output.spark.read.schema(members.schema).parquet(path)
        if not staged.isEmpty() and (
            any(observation.get.values()) or has_duplicate_keys(staged)
        ):
            write_table(audit_members(staged), report_path := f"{path}-violations")
            raise ConstraintViolation(
                output.spark.read.parquet(report_path), report_path
            )

    output.unless_finished(name, write_and_audit)
    return output.spark.read.schema(members.schema).parquet(output.path(name))
