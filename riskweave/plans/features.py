"""Feature tables: every per-user block of one family, as (UID, feature, value) rows.

Each block job returns a long table with string key columns (log, column,
measure ...) and numeric statistic columns; here every statistic becomes one
named feature ``{block}_{keys...}_{stat}``. The long form keeps the schema
fixed however many category values the data holds, and the model stage turns
it into one vector per user without a thousand-column DataFrame.

Two families:

* **profile**: what a user does: counts, amounts, time, daily, session and
  share features;
* **context**: how crowded and varied the IPs, devices, merchants and time
  slots a user touches are, over all users of the same population.

Training and scoring populations go through one plan and come out with a
``split`` column; neither counts in the other's context. Users without events have their event
counts, which are 0, and no other rows; the model stage fills the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.plans import context, logs, profile
from riskweave.session import stored
from riskweave.sources.tables import SPLITS, split_and_user

Block = Callable[..., DataFrame]


def event_counts(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Operations and payments of every user of the population, 0 where there are none."""
    return logs.user_event_counts(spark, data_dir, population).fillna(0, ["op_events", "txn_events"])


PROFILE_BLOCKS: dict[str, Block] = {
    "counts": event_counts,
    "ratio": logs.user_txn_op_ratio,
    "columns": partial(profile.user_column_profile, brands=True),
    "amount": profile.user_amount_stats,
    "time": profile.user_time_stats,
    "share": profile.user_category_shares,
    "hourspan": profile.daily_hour_span,
    "daily": profile.daily_activity,
    "dailynull": profile.daily_null_stats,
    "dailymerchant": profile.daily_merchant_stats,
    "session": profile.session_sizes,
    "sessionratio": profile.session_txn_ratio,
    "sessiondiv": profile.session_diversity,
    "dailydiv": profile.daily_diversity,
}

CONTEXT_BLOCKS: dict[str, Block] = {
    "counts": event_counts,
    "columns": profile.user_column_profile,
    "numeric": profile.user_numeric_profile,
    "payments": profile.user_payment_stats,
    "nulls": profile.user_null_profile,
    "entity_op": context.entity_context_op,
    "entity_txn": context.entity_context_txn,
    "sharing_op": context.entity_sharing_op,
    "time": context.time_context,
    "session": context.session_context,
    "entitytime": context.entity_time_context,
    "numctx": context.numeric_context,
    "dispersion": context.context_dispersion,
    "nullctx": context.null_context,
    "load": context.context_load_ratio,
}

FAMILIES = {"profile": PROFILE_BLOCKS, "context": CONTEXT_BLOCKS}
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType,
           T.DecimalType, T.BooleanType)


def to_long(block: DataFrame, prefix: str) -> DataFrame:
    """(UID, feature, value) from a block's key and statistic columns; nulls are dropped."""
    fields = [f for f in block.schema.fields if f.name != "UID"]
    keys = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    stats = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    prefix_cols = [F.lit(prefix)] + [F.coalesce(F.col(k), F.lit("null")) for k in keys]
    cells = [F.struct(F.concat_ws("_", *prefix_cols, F.lit(s)).alias("feature"),
                      F.col(s).cast("double").alias("value")) for s in stats]
    return (block.select("UID", F.inline(F.array(*cells)))
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))


def family_features(spark: SparkSession, data_dir: str, family: str,
                    population: str = "train") -> DataFrame:
    """All (UID, feature, value) rows of one feature family for one population."""
    parts = [to_long(job(spark, data_dir, population), name)
             for name, job in FAMILIES[family].items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_table(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Features of both populations, planned once: (split, UID, feature, value)."""
    return family_features(spark, data_dir, family, "both").select(*split_and_user(), "feature", "value")


def stored_features(spark: SparkSession, data_dir: str, family: str) -> list[DataFrame]:
    """(UID, feature, value) of the training and of the scoring population, computed once and stored."""
    table = stored(feature_table(spark, data_dir, family), f"{family}_features")
    return [table.filter(F.col("split") == split).drop("split") for split in SPLITS]


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile of labelled and roster users, one row per user and feature."""
    return feature_table(spark, data_dir, "profile")


def context_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user context features of labelled and roster users, one row per user and feature."""
    return feature_table(spark, data_dir, "context")
