"""Event feeds that deliver some events more than once, loaded into one event store.

An event id names an event: deliveries that share it are one event, while equal
events with different ids really happened twice. Each load is one write: it
holds the events that no earlier load stored, the rejected ones with their
reason, and for known events how often they came again. A load counts once its
write is complete, so one that stopped half-way is simply run again, and one
that is complete is not loaded twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.plans.ingest import LOG_COLUMNS, reject_reason
from riskweave.session import scratch_path
from riskweave.sources import sinks
from riskweave.sources.schemas import OPERATIONS, TRANSACTIONS
from riskweave.sources.tables import Tables

EVENT, REPLAY, REJECTED = "event", "replay", "rejected"

_TYPES = {f.name: f.dataType for f in (*OPERATIONS, *TRANSACTIONS)}
STORED = T.StructType([T.StructField(name, kind) for name, kind in (
    ("log", T.StringType()), ("event_id", T.LongType()), ("deliveries", T.LongType()),
    *((c, _TYPES[c]) for c in LOG_COLUMNS), ("status", T.StringType()), ("reason", T.StringType()))])


def _stored(spark: SparkSession, store: str) -> DataFrame:
    """Rows of all complete loads."""
    loads = [sinks.latest_version(spark, os.path.join(store, name)) for name in sinks.list_names(spark, store)]
    loads = [path for path in loads if path]
    return spark.read.schema(STORED).parquet(*loads) if loads else spark.createDataFrame([], STORED)


def load_feeds(op_feed: DataFrame, txn_feed: DataFrame, store: str, load: str) -> None:
    """Add the deliveries of one load, named ``load``, to ``store``. Loads run one after the other."""
    spark, target = op_feed.sparkSession, os.path.join(store, load)
    if sinks.latest_version(spark, target):
        return
    deliveries = op_feed.withColumn("log", F.lit("op")).unionByName(txn_feed.withColumn("log", F.lit("txn")), True)
    events = deliveries.groupBy("log", "event_id").agg(
        F.count("*").alias("deliveries"), *(F.any_value(c).alias(c) for c in LOG_COLUMNS))
    known = _stored(spark, store).where(F.col("status") != REPLAY).select("log", "event_id", F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), reject_reason())
    rows = (events.join(known, ["log", "event_id"], "left").withColumn("reason", reason)
            .withColumn("status", F.when(F.col("known"), REPLAY).when(F.col("reason").isNotNull(), REJECTED).otherwise(EVENT)))
    sinks.write_version(spark, rows.select(*STORED.names).write, target)


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """Every stored event once, with the number of its deliveries in all loads."""
    rows = _stored(spark, store)
    counts = rows.where(F.col("status") != REJECTED).groupBy("log", "event_id").agg(F.sum("deliveries").alias("deliveries"))
    return (rows.where(F.col("status") == EVENT).drop("deliveries").join(counts, ["log", "event_id"])
            .select("log", "event_id", "deliveries", *LOG_COLUMNS))


def rejected_events(spark: SparkSession, store: str) -> DataFrame:
    """Every delivered event that cannot be used, once, with the reason."""
    return _stored(spark, store).where(F.col("status") == REJECTED).select("log", "event_id", *LOG_COLUMNS, "reason")


def ingest_event_feeds(spark: SparkSession, data_dir: str, store: str | None = None, load: str = "first") -> DataFrame:
    """Load both stored feeds and return all events of the store."""
    t = Tables(spark, data_dir)
    store = store or scratch_path(spark, "event_feeds")
    load_feeds(t.op_feed, t.txn_feed, store, load)
    return stored_events(spark, store)


def _feed_sql(log: str, own: list[str]) -> str:
    columns = ", ".join(f"any_value({c}) AS {c}" if c in own else f"NULL AS {c}" for c in LOG_COLUMNS if c not in ("UID", "day"))
    return (f"SELECT '{log}' AS log, event_id, count(*) AS deliveries, UID, day, {columns} FROM {log}_feed "
            f"WHERE UID IS NOT NULL AND day BETWEEN 1 AND 30 GROUP BY event_id, UID, day")


INGEST_EVENT_FEEDS_SQL = f"{_feed_sql('op', OPERATIONS.names)} UNION ALL {_feed_sql('txn', TRANSACTIONS.names)}"
