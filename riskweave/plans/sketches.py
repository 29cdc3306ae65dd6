"""Approximate versions of the distinct-count and quantile jobs, for very large logs.

Exact distinct counts need every (group, user) pair shuffled once; here each
group carries a small HyperLogLog sketch instead (``hll_sketch_agg`` with
``2^12`` registers: about 1.6% relative standard error, and exact while a
group holds only a few hundred values, because the sketch keeps the values
themselves until it fills). Sketches merge map-side, so a group shared by a
third of all users still costs one sketch per executor in the shuffle.
Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error at most
n / 10,000) and return amounts the user actually had. Per-user results are
restricted to labelled users after aggregating, so a heavy account's rows are
pre-reduced before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.context import join_inner, user_keys
from riskweave.operators.events import distinct_tags, events, spine
from riskweave.operators.rules import TXN_RULE_COLUMNS
from riskweave.plans.context import OP_ENTITY_KEYS
from riskweave.sources.tables import Tables

SKETCH_LG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-null values of a column, as a bigint."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def approx_entity_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user and key: mean events and estimated distinct users on the
    key values of the user's operations (IPs, devices, categories)."""
    t = Tables(spark, data_dir)
    rows = events(t.op_train)
    structs = [F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("kv"))
               for k in OP_ENTITY_KEYS]
    long = rows.select("UID", F.inline(F.array(*structs))).filter(F.col("kv").isNotNull())
    inner = long.groupBy("key", "kv").agg(F.count("*").alias("events"),
                                          approx_distinct("UID").alias("users"))
    weights = user_keys(rows, OP_ENTITY_KEYS, spine(t.tag_train))
    return (join_inner(weights, inner)
            .groupBy("UID", "key")
            .agg((F.sum(F.col("n") * F.col("events")) / F.sum("n")).alias("events_mean"),
                 (F.sum(F.col("n") * F.col("users")) / F.sum("n")).alias("users_mean")))


def approx_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment attribute value: estimated distinct users and distinct abusers."""
    t = Tables(spark, data_dir)
    cols = [c for c in TXN_RULE_COLUMNS if c != "trans_amt"]
    tags = distinct_tags(t.tag_train).filter(F.col("Tag") == 1).select("UID", F.lit(1).alias("_pos"))
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
               for c in cols]
    long = (t.txn_train.filter(F.col("UID").isNotNull())
            .join(tags, "UID", "left")
            .select("UID", "_pos", F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))
    return long.groupBy("column", "value").agg(
        approx_distinct("UID").alias("users"),
        F.coalesce(approx_distinct(F.when(F.col("_pos") == 1, F.col("UID"))), F.lit(0))
        .cast("bigint").alias("positive_users"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user: number of payment amounts and their approximate median and p90."""
    t = Tables(spark, data_dir)
    amounts = t.txn_train.filter(F.col("trans_amt").isNotNull() & F.col("UID").isNotNull())
    q = F.percentile_approx("trans_amt", [0.5, 0.9], QUANTILE_ACCURACY)
    per_user = amounts.groupBy("UID").agg(F.count("*").alias("n"), q.alias("_q"))
    return (per_user.join(spine(t.tag_train), "UID", "left_semi")
            .select("UID", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_daily_merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user and day: payments and estimated distinct merchants."""
    t = Tables(spark, data_dir)
    daily = events(t.txn_train).groupBy("UID", "day").agg(
        F.count("*").alias("payments"),
        F.coalesce(approx_distinct("merchant"), F.lit(0)).cast("bigint").alias("merchants"))
    return daily.join(spine(t.tag_train), "UID", "left_semi")
