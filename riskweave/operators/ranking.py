"""Global ranks and running sums without a single-task window.

A window with an ORDER BY but no PARTITION BY (or partitioned by a two-valued
label) runs in one task. Here rows are range-partitioned on the sort order,
lineage is cut with a checkpoint so partition membership is fixed, each
partition ranks its own rows, and per-partition totals (one small row per
partition and group) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root


def ranked(df: DataFrame, order: list[Column], groups: list[str] | None = None,
           sums: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1..n within ``groups`` in ``order``) and running sums.

    ``order`` must be a total order within a group (end it with a unique key).
    ``sums`` maps output names to numeric expressions summed from the first
    row of the group up to and including the current row.
    """
    groups = groups or []
    sums = sums or {}
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without a number, adaptive execution merges small ranges, so a small table gets few.
    n = [partitions] if partitions else []
    base = df.withColumns({f"_v_{k}": v for k, v in sums.items()}) if sums else df
    parted = base.repartitionByRange(*n, *[F.col(g) for g in groups], *order).checkpoint(eager=True)
    parted = parted.withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parted = parted.withColumn("_lrank", F.row_number().over(
        Window.partitionBy("_pid", *groups).orderBy(*order)))
    for k in sums:
        parted = parted.withColumn(f"_l_{k}", F.sum(f"_v_{k}").over(local))
    totals = parted.groupBy("_pid", *groups).agg(
        F.count("*").alias("_cnt"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *groups,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    # One row per (partition, group): bounded by the partition count times the groups.
    out = parted.join(F.broadcast(offsets), ["_pid", *groups])
    out = out.withColumn("rank", (F.col("_off") + F.col("_lrank")).cast("bigint"))
    for k in sums:
        out = out.withColumn(k, F.col(f"_o_{k}") + F.col(f"_l_{k}"))
    drop = ["_pid", "_lrank", "_off", "_cnt"] + [c for k in sums for c in
                                                 (f"_v_{k}", f"_l_{k}", f"_o_{k}")]
    return out.drop(*[c for c in drop if c in out.columns])
