"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project `columns` through a generator so downstream filters do not re-evaluate them.

    Predicate pushdown normally inlines projected expressions into the filter, which would parse
    the same JSON once per field tested. Filters on a generator's output cannot be pushed below it.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20, 0)")).cast("string")
