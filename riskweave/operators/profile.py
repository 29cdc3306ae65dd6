"""Per-user building blocks: long unpivots, statistic blocks and two-level aggregates.

Results are long tables keyed by (UID, [log,] column or measure): one row per
user and attribute rather than hundreds of generated column names. Every
builder aggregates with partial (map-side) aggregation, so a user holding a
large share of all rows is pre-reduced on every executor before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.stats import stats


def only_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` whose UID is in ``users`` (a semi join)."""
    return df.join(users.select("UID"), "UID", "left_semi")


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column",
            value: str = "value", cast: str | None = "string") -> DataFrame:
    """Long form: one row per input row and listed column; nulls are kept as rows."""
    selected = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c)
                                 for c in cols])
    return selected.unpivot(ids, cols, name, value)


def stat_block(long: DataFrame, keys: list[str], names: list[str], value: str = "value") -> DataFrame:
    """Named statistics of ``value`` per ``keys`` group."""
    return long.groupBy(*keys).agg(*stats(F.col(value), names))


def two_level(df: DataFrame, user_keys: list[str], bucket: list[str],
              inner: dict[str, Column]) -> DataFrame:
    """Inner aggregates per (user_keys + bucket); only buckets with rows exist."""
    return df.groupBy(*user_keys, *bucket).agg(*[c.alias(n) for n, c in inner.items()])


def top_value(long: DataFrame, keys: list[str], numeric: Column | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group; ties go to the smallest value.

    ``numeric`` orders values numerically where given (null elsewhere), else
    text byte order decides.
    """
    counted = (long.filter(F.col("value").isNotNull())
               .withColumn("_num", numeric if numeric is not None else F.lit(None).cast("double"))
               .groupBy(*keys, "value", "_num").agg(F.count("*").alias("n")))
    best = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), "_num", "value"))
    return (counted.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.value").alias("value"), F.col("_best.n").alias("n")))
