"""Array checks and distance expressions over feature arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bad_entry(features: str | Column) -> Column:
    """True when some entry is NULL or NaN (NULL when the array is NULL)."""
    return F.exists(_c(features), lambda x: x.isNull() | F.isnan(x))


def is_clean_vector(features: str | Column, width: str | Column | int) -> Column:
    """Non-NULL array of exactly ``width`` entries, none NULL or NaN."""
    f = _c(features)
    w = F.lit(width) if isinstance(width, int) else _c(width)
    return (
        f.isNotNull()
        & (F.size(f) == w)
        & ~F.coalesce(has_bad_entry(f), F.lit(True))
    )


def euclidean(a: str | Column, b: str | Column) -> Column:
    """Square root of the summed squared differences, from differences."""
    sq = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def manhattan(a: str | Column, b: str | Column) -> Column:
    """Sum of absolute differences."""
    ab = F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y))
    return F.aggregate(ab, F.lit(0.0), lambda acc, v: acc + v)


def positive_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 (IEEE addition of +0.0), leaving every other value."""
    return c + F.lit(0.0)
