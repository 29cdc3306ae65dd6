"""Aggregate expressions shared by every per-user, per-day and per-session builder.

Conventions: medians and distinct counts are exact; the standard deviation is
the sample one (null for a single value); skewness is the bias-adjusted sample
skewness, null under three values and 0 for a constant group; the sum of an
all-null group is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skew(x: Column) -> Column:
    """Bias-adjusted sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2)."""
    n = F.count(x)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.stddev_pop(x) == 0, F.lit(0.0))
            .otherwise(F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)))


def stat(name: str, x: Column) -> Column:
    """One named statistic of x: max, min, mean, median, sum, std, skew, range, n, nd."""
    if name == "max":
        return F.max(x).cast("double")
    if name == "min":
        return F.min(x).cast("double")
    if name == "mean":
        return F.avg(x)
    if name == "median":
        return F.median(x).cast("double")
    if name == "sum":
        return F.coalesce(F.sum(x).cast("double"), F.lit(0.0))
    if name == "std":
        return F.stddev_samp(x)
    if name == "skew":
        return adjusted_skew(x)
    if name == "range":
        return (F.max(x) - F.min(x)).cast("double")
    if name == "n":
        return F.count(x)
    if name == "nd":
        return F.count_distinct(x)
    raise ValueError(f"unknown statistic {name}")


STAT4 = ["max", "min", "mean", "median"]
STAT8 = ["max", "min", "mean", "median", "sum", "std", "skew", "range"]


def stats(x: Column, names: list[str]) -> list[Column]:
    return [stat(n, x).alias(n) for n in names]
