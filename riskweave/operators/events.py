"""Event-level building blocks: clean events, the unified log, spines and tags.

An *event* is a stored log row with a non-null UID and day; repeated rows are
kept and count each time (the logs have no event id). The *spine* of a job is
the set of users it reports on: the distinct labelled users, or the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.clock import with_time_fields

OP, TXN = 0, 1
LOG_NAMES = {OP: "op", TXN: "txn"}

# Attributes both logs carry and that identify a device, network or place.
SHARED_COLUMNS = ["device1", "device2", "device_code1", "device_code2", "device_code3",
                  "geo_code", "ip1", "ip1_sub", "mac1"]


def events(log: DataFrame) -> DataFrame:
    """Rows usable as events: non-null UID and day."""
    return log.filter(F.col("UID").isNotNull() & F.col("day").isNotNull())


def unify_logs(op: DataFrame, txn: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stack both logs into one event log with ``type`` 0 (operation) or 1 (payment).

    ``columns`` lists extra columns to carry; one missing from a log is null
    there. Duplicate rows are kept.
    """
    columns = [c for c in (columns or []) if c not in ("UID", "day", "time")]

    def side(df: DataFrame, kind: int) -> DataFrame:
        present = set(df.columns)
        extra = [F.col(c) if c in present else F.lit(None).alias(c) for c in columns]
        return df.select("UID", F.lit(kind).alias("type"), "day", "time", *extra)

    return side(op, OP).unionByName(side(txn, TXN))


def unified_events(op: DataFrame, txn: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Both logs' events with the derived time fields (hour ... minute_index)."""
    return with_time_fields(events(unify_logs(op, txn, columns)))


def spine(users: DataFrame) -> DataFrame:
    """Distinct users of a label, roster or ID table."""
    return users.select("UID").filter(F.col("UID").isNotNull()).distinct()


def distinct_tags(tags: DataFrame) -> DataFrame:
    """One (UID, Tag) per labelled user; a user with two tags takes the larger."""
    return (tags.filter(F.col("UID").isNotNull())
            .groupBy("UID").agg(F.max("Tag").alias("Tag")))


def log_label(kind: int) -> F.Column:
    return F.lit(LOG_NAMES[kind])
