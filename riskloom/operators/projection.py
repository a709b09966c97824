"""Prevent predicate pushdown from recomputing expensive columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so they are computed once, however many filters use them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse
    the same text again for every predicate. It does not do this for generator output.
    Filters on the other columns are still pushed down to the scan.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        rows.columns
    )
