"""Sessionization of the unified log.

Per user, events of both logs ordered by minute index form sessions; a new
session starts when the gap to the previous event exceeds ``gap`` minutes, and
``period`` numbers a user's sessions from 1. Events without a minute index have
no session.

Events are first reduced to one row per (UID, minute_index) with per-log
counts. Events in the same minute always share a session, so nothing is lost,
and a user's window then holds at most one row per minute of the month
whatever the user's event volume: a scripted account with a third of all rows
sorts at most 30 * 1440 rows in its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.events import OP, TXN


def minute_sessions(unified: DataFrame, gap: int = 10) -> DataFrame:
    """(UID, minute_index, op_n, txn_n, period) for every minute a user was active."""
    minutes = (unified.filter(F.col("minute_index").isNotNull())
               .groupBy("UID", "minute_index")
               .agg(F.count_if(F.col("type") == OP).alias("op_n"),
                    F.count_if(F.col("type") == TXN).alias("txn_n")))
    w = Window.partitionBy("UID").orderBy("minute_index")
    starts = F.when(F.col("minute_index") - F.lag("minute_index").over(w) <= gap, 0).otherwise(1)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (minutes.withColumn("_start", starts)
            .withColumn("period", F.sum("_start").over(running).cast("int"))
            .drop("_start"))


def sessionize(unified: DataFrame, gap: int = 10) -> DataFrame:
    """Every event of ``unified`` with its ``period`` (null without a minute index)."""
    periods = minute_sessions(unified, gap).select("UID", "minute_index", "period")
    return unified.join(periods, ["UID", "minute_index"], "left")


def session_table(unified: DataFrame, gap: int = 10) -> DataFrame:
    """One row per (UID, period): start/end minute and per-log event counts."""
    return (minute_sessions(unified, gap)
            .groupBy("UID", "period")
            .agg(F.min("minute_index").alias("start_minute"),
                 F.max("minute_index").alias("end_minute"),
                 F.sum("op_n").alias("op_events"),
                 F.sum("txn_n").alias("txn_events"))
            .withColumn("events", F.col("op_events") + F.col("txn_events")))
