"""Rings of users who share devices or accounts, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.components import connected_components
from riskweave.operators.events import distinct_tags
from riskweave.operators.rules import user_values
from riskweave.sources.tables import Tables

#: Identifiers that tie two users together when both have used the same one.
LINK_COLUMNS = ["device_code1", "device_code2", "device_code3", "mac1", "acc_id1", "acc_id2", "acc_id3"]


def abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of any log: its ring, named by the smallest UID, and the ring's users, labels and abusers.

    Each shared value ties its users to the smallest UID among them, so a
    value used by a million users makes a million links and not a million
    million. Blank values tie nobody; a user without ties is a ring of one.
    """
    t = Tables(spark, data_dir)
    logs = [t.op_train, t.txn_train, t.op_score, t.txn_score]
    users = values = None
    for log in logs:
        own = log.select("UID").where("UID is not null").distinct()
        used = user_values(log, [c for c in LINK_COLUMNS if c in log.columns])
        users = own if users is None else users.union(own)
        values = used if values is None else values.union(used)
    values = values.where(F.col("value").rlike(r"\S")).distinct()
    first = values.groupBy("column", "value").agg(F.min("UID").alias("first"))
    ties = values.join(first, ["column", "value"]).select(F.col("UID").alias("a"), F.col("first").alias("b"))
    rings = connected_components(ties).withColumnRenamed("node", "UID")
    rows = (users.distinct().join(rings, "UID", "left").join(distinct_tags(t.tag_train).select("UID", "Tag"), "UID", "left")
            .select("UID", F.coalesce("component", "UID").alias("ring"), "Tag"))
    counts = rows.groupBy("ring").agg(F.count("*").alias("users"), F.count("Tag").alias("tagged"),
                                      F.count_if(F.col("Tag") == 1).alias("abusers"))
    return rows.select("UID", "ring").join(counts, "ring").select("UID", "ring", "users", "tagged", "abusers")
