"""Column helpers for flags, null-safe sums and explanation strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def concat_findings(findings: Iterable[Column], separator: str, default: str) -> Column:
    """Concatenate the non-null findings in order, or return ``default`` if the result is empty."""
    joined = F.concat_ws(separator, *findings)
    return F.when(joined == "", default).otherwise(joined)


def is_verified(status_col: str = "kyc_status") -> Column:
    """Return whether the status is exactly ``Verified``. Null-safe: a null status gives false."""
    return F.col(status_col).eqNullSafe("Verified")
