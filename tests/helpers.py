"""Helpers for collecting, normalizing and comparing DataFrame rows."""

from collections import Counter
from datetime import UTC, datetime


def comparable(value, digits=10):
    """Normalize a value to a hashable form, with datetimes in UTC and floats rounded to ``digits`` significant digits."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(comparable(element, digits) for element in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(f"{value:.{digits}g}") if isinstance(value, float) else value


def arrow_to_tuples(table):
    """Convert an Arrow table's rows, including nested lists and structs, to tuples."""
    return [comparable(row, digits=17) for row in table.to_pylist()]


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, optionally selecting only the given columns."""
    return arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual, expected):
    """Assert that two collections contain the same rows, ignoring order but counting duplicates."""
    actual = Counter(map(comparable, actual))
    expected = Counter(map(comparable, expected))
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )
