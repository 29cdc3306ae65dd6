"""Event-log jobs: the unified log, sessions, per-user counts and per-row enrichments.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.clock import with_time_fields
from riskweave.functions.text import device_brand, safe_ratio, version_part
from riskweave.operators.context import join_inner
from riskweave.operators.events import (OP, TXN, distinct_tags, events, spine, unified_events,
                                        unify_logs)
from riskweave.operators.sessions import minute_sessions, session_table as build_session_table
from riskweave.plans import sql_fragments as Q
from riskweave.sources.tables import Tables


def crowded_ip_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labelled users act in bursts from IPs that many other users share.

    Per labelled user: events in both logs, number of sessions and their mean
    and largest size, and over the user's operations on a known IP the mean
    number of operations and of distinct users on that IP.
    """
    t = Tables(spark, data_dir)
    users = spine(t.tag_train)
    unified = unified_events(t.op_train, t.txn_train)
    counts = unified.groupBy("UID").agg(F.count("*").alias("events"))
    sessions = (build_session_table(unified)
                .groupBy("UID")
                .agg(F.count("*").alias("sessions"),
                     F.avg("events").alias("session_events_mean"),
                     F.max("events").alias("session_events_max")))
    op = events(t.op_train).filter(F.col("ip1").isNotNull()).select("UID", "ip1")
    ip_stats = op.groupBy("ip1").agg(F.count("*").alias("ip_events"),
                                     F.count_distinct("UID").alias("ip_users"))
    # Reduce the user's operations to (UID, ip1, n) before the join; a gateway
    # IP shared by very many users is salted in the join.
    user_ips = (op.groupBy("UID", "ip1").agg(F.count("*").alias("n"))
                .select("UID", F.lit("ip1").alias("key"), F.col("ip1").alias("kv"), "n"))
    crowd = (join_inner(user_ips, ip_stats.select(F.lit("ip1").alias("key"), F.col("ip1").alias("kv"),
                                                  "ip_events", "ip_users"))
             .groupBy("UID")
             .agg((F.sum(F.col("n") * F.col("ip_events")) / F.sum("n")).alias("ip_events_mean"),
                  (F.sum(F.col("n") * F.col("ip_users")) / F.sum("n")).alias("ip_users_mean")))
    return (users.join(counts, "UID", "left")
            .join(sessions, "UID", "left")
            .join(crowd, "UID", "left")
            .select("UID",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    "session_events_mean",
                    F.col("session_events_max").cast("bigint").alias("session_events_max"),
                    "ip_events_mean", "ip_users_mean"))


CROWDED_IP_BURST_USERS_SQL = f"""
WITH u AS {Q.UNIFIED},
ms AS {Q.MINUTE_SESSIONS},
ses AS (SELECT UID, period, sum(op_n + txn_n) AS n FROM ms GROUP BY UID, period),
sagg AS (SELECT UID, count(*) AS sessions, avg(n) AS session_events_mean,
                max(n) AS session_events_max FROM ses GROUP BY UID),
ev AS (SELECT UID, count(*) AS events FROM u GROUP BY UID),
op AS (SELECT UID, ip1 FROM op_train WHERE UID IS NOT NULL AND day IS NOT NULL AND ip1 IS NOT NULL),
ips AS (SELECT ip1, count(*) AS e, count(DISTINCT UID) AS us FROM op GROUP BY ip1),
crowd AS (SELECT op.UID, avg(ips.e) AS ip_events_mean, avg(ips.us) AS ip_users_mean
          FROM op JOIN ips USING (ip1) GROUP BY op.UID)
SELECT s.UID, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
       CAST(coalesce(sagg.sessions, 0) AS BIGINT) AS sessions,
       sagg.session_events_mean, CAST(sagg.session_events_max AS BIGINT) AS session_events_max,
       crowd.ip_events_mean, crowd.ip_users_mean
FROM {Q.SPINE} s LEFT JOIN ev USING (UID) LEFT JOIN sagg USING (UID) LEFT JOIN crowd USING (UID)
"""


def unified_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both training logs stacked with a type marker (0 op, 1 payment) and time fields.

    Every stored row is kept, repeats and rows without UID or day included.
    """
    t = Tables(spark, data_dir)
    return (with_time_fields(unify_logs(t.op_train, t.txn_train))
            .select("UID", F.col("type").cast("int"), "day", "time", "hour", "minute",
                    "hour_period", "hour_period_as", "minute_index"))


UNIFIED_EVENT_LOG_SQL = f"""
SELECT UID, type, day, time, hour, minute, {Q.day_part('hour')} AS hour_period,
       (day - 1) * 4 + {Q.day_part('hour')} AS hour_period_as,
       day * 1440 + hour * 60 + minute AS minute_index
FROM (SELECT *, {Q.HOUR} AS hour, {Q.MINUTE} AS minute FROM (
        SELECT UID, 0 AS type, day, time FROM op_train
        UNION ALL SELECT UID, 1 AS type, day, time FROM txn_train))
"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training event with a valid time, numbered by activity session.

    Sessions run across both logs; a gap of more than 10 minutes starts a new
    one and ``period`` numbers a user's sessions 1..n.
    """
    t = Tables(spark, data_dir)
    unified = unified_events(t.op_train, t.txn_train).filter(F.col("minute_index").isNotNull())
    periods = minute_sessions(unified).select("UID", "minute_index", "period")
    return (unified.join(periods, ["UID", "minute_index"])
            .select("UID", F.col("type").cast("int"), "day", "time", "minute_index", "period"))


SESSIONIZE_EVENTS_SQL = f"""
SELECT UID, type, day, time, minute_index, period FROM {Q.SESSIONIZED}
WHERE minute_index IS NOT NULL
"""


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training user session: start and end minute, op and payment counts."""
    t = Tables(spark, data_dir)
    return (build_session_table(unified_events(t.op_train, t.txn_train))
            .select("UID", "period", "start_minute", "end_minute", "op_events",
                    "txn_events", "events"))


SESSION_TABLE_SQL = f"""
SELECT UID, period, min(minute_index) AS start_minute, max(minute_index) AS end_minute,
       CAST(sum(op_n) AS BIGINT) AS op_events, CAST(sum(txn_n) AS BIGINT) AS txn_events,
       CAST(sum(op_n + txn_n) AS BIGINT) AS events
FROM {Q.MINUTE_SESSIONS} GROUP BY UID, period
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user seen in either training log, with per-log event counts."""
    t = Tables(spark, data_dir)
    both = unify_logs(t.op_train, t.txn_train).filter(F.col("UID").isNotNull())
    dated = F.col("day").isNotNull()
    return (both.groupBy("UID")
            .agg(F.count_if(dated & (F.col("type") == OP)).alias("op_events"),
                 F.count_if(dated & (F.col("type") == TXN)).alias("txn_events"))
            .withColumn("in_op", F.col("op_events") > 0)
            .withColumn("in_txn", F.col("txn_events") > 0))


ACTIVE_USERS_SQL = """
SELECT UID, count(*) FILTER (WHERE type = 0 AND day IS NOT NULL) AS op_events,
       count(*) FILTER (WHERE type = 1 AND day IS NOT NULL) AS txn_events,
       count(*) FILTER (WHERE type = 0 AND day IS NOT NULL) > 0 AS in_op,
       count(*) FILTER (WHERE type = 1 AND day IS NOT NULL) > 0 AS in_txn
FROM (SELECT UID, 0 AS type, day FROM op_train UNION ALL SELECT UID, 1, day FROM txn_train)
WHERE UID IS NOT NULL GROUP BY UID
"""


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training payment with its user's label (null for unlabelled users)."""
    t = Tables(spark, data_dir)
    return (t.txn_train.select("UID", "day", "time", "merchant", "trans_amt")
            .join(distinct_tags(t.tag_train), "UID", "left"))


LABELLED_TRANSACTIONS_SQL = """
SELECT t.UID, t.day, t.time, t.merchant, t.trans_amt, g.Tag
FROM txn_train t LEFT JOIN (SELECT UID, max(Tag) AS Tag FROM tag_train GROUP BY UID) g USING (UID)
"""


def event_ip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training operation with the operations and distinct users seen on its IP."""
    op = Tables(spark, data_dir).op_train.select("UID", "day", "time", "ip1")
    load = (op.filter(F.col("ip1").isNotNull())
            .groupBy("ip1").agg(F.count("*").alias("ip_events"),
                                F.count_distinct("UID").alias("ip_users")))
    return op.join(load, "ip1", "left").select("UID", "day", "time", "ip1", "ip_events", "ip_users")


EVENT_IP_LOAD_SQL = """
SELECT o.UID, o.day, o.time, o.ip1, l.ip_events, l.ip_users
FROM op_train o LEFT JOIN (SELECT ip1, count(*) AS ip_events, count(DISTINCT UID) AS ip_users
                           FROM op_train WHERE ip1 IS NOT NULL GROUP BY ip1) l USING (ip1)
"""


def handset_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each handset model text of either training log with its cleaned brand and row count."""
    t = Tables(spark, data_dir)
    models = t.op_train.select("device2").unionByName(t.txn_train.select("device2"))
    return (models.groupBy("device2").agg(F.count("*").alias("events"))
            .select("device2", device_brand(F.col("device2")).alias("brand"), "events"))


HANDSET_BRANDS_SQL = f"""
SELECT device2, {Q.brand('device2')} AS brand, count(*) AS events
FROM (SELECT device2 FROM op_train UNION ALL SELECT device2 FROM txn_train) GROUP BY device2
"""


def major_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations and distinct users per major app version (null for unreadable versions)."""
    op = Tables(spark, data_dir).op_train
    return (op.withColumn("major", version_part(F.col("version"), 1))
            .groupBy("major").agg(F.count("*").alias("events"),
                                  F.count_distinct("UID").alias("users")))


MAJOR_VERSION_USAGE_SQL = f"""
SELECT {Q.major('version')} AS major, count(*) AS events, count(DISTINCT UID) AS users
FROM op_train GROUP BY 1
"""


def txn_amount_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training payment with balance plus, minus and divided by the amount."""
    txn = Tables(spark, data_dir).txn_train
    amt, bal = F.col("trans_amt"), F.col("bal")
    return txn.select("UID", "day", "time", "trans_amt", "bal",
                      (bal + amt).alias("money1"), (bal - amt).alias("money2"),
                      safe_ratio(bal, amt).alias("bal_amt"))


TXN_AMOUNT_FIELDS_SQL = """
SELECT UID, day, time, trans_amt, bal, bal + trans_amt AS money1, bal - trans_amt AS money2,
       CASE WHEN trans_amt <> 0 THEN bal / trans_amt END AS bal_amt
FROM txn_train
"""


def stacked_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split event counts of labelled (train) and roster (score) users.

    The splits are stacked so features can be derived once for both; days
    restart per split, so a split's users are only counted in its own logs.
    """
    t = Tables(spark, data_dir)
    users = (spine(t.tag_train).withColumn("split", F.lit("train"))
             .unionByName(spine(t.score_roster).withColumn("split", F.lit("score"))))

    def log(df: DataFrame, split: str, kind: int) -> DataFrame:
        return events(df).select("UID", F.lit(split).alias("split"), F.lit(kind).alias("type"))

    logs_ = (log(t.op_train, "train", OP).unionByName(log(t.txn_train, "train", TXN))
             .unionByName(log(t.op_score, "score", OP)).unionByName(log(t.txn_score, "score", TXN)))
    counts = logs_.groupBy("split", "UID").agg(
        F.count_if(F.col("type") == OP).alias("op_events"),
        F.count_if(F.col("type") == TXN).alias("txn_events"))
    return (users.join(counts, ["split", "UID"], "left")
            .select("split", "UID",
                    F.coalesce("op_events", F.lit(0)).alias("op_events"),
                    F.coalesce("txn_events", F.lit(0)).alias("txn_events")))


STACKED_USER_COUNTS_SQL = """
WITH users AS (SELECT DISTINCT 'train' AS split, UID FROM tag_train WHERE UID IS NOT NULL
               UNION SELECT DISTINCT 'score', UID FROM score_roster WHERE UID IS NOT NULL),
ev AS (SELECT 'train' AS split, UID, 0 AS type FROM op_train WHERE day IS NOT NULL
       UNION ALL SELECT 'train', UID, 1 FROM txn_train WHERE day IS NOT NULL
       UNION ALL SELECT 'score', UID, 0 FROM op_score WHERE day IS NOT NULL
       UNION ALL SELECT 'score', UID, 1 FROM txn_score WHERE day IS NOT NULL),
c AS (SELECT split, UID, count(*) FILTER (WHERE type = 0) AS op_events,
             count(*) FILTER (WHERE type = 1) AS txn_events FROM ev GROUP BY split, UID)
SELECT u.split, u.UID, coalesce(c.op_events, 0) AS op_events, coalesce(c.txn_events, 0) AS txn_events
FROM users u LEFT JOIN c USING (split, UID)
"""


def user_event_counts(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Operations and payments per labelled user; null where the user has none in a log."""
    t = Tables(spark, data_dir, population)
    both = events(unify_logs(t.op_train, t.txn_train))
    counts = both.groupBy("UID").agg(
        F.nullif(F.count_if(F.col("type") == OP), F.lit(0)).alias("op_events"),
        F.nullif(F.count_if(F.col("type") == TXN), F.lit(0)).alias("txn_events"))
    return spine(t.tag_train).join(counts, "UID", "left")


USER_EVENT_COUNTS_SQL = f"""
SELECT s.UID, nullif(count(*) FILTER (WHERE e.type = 0), 0) AS op_events,
       nullif(count(*) FILTER (WHERE e.type = 1), 0) AS txn_events
FROM {Q.SPINE} s LEFT JOIN (SELECT UID, 0 AS type FROM op_train WHERE day IS NOT NULL
                           UNION ALL SELECT UID, 1 FROM txn_train WHERE day IS NOT NULL) e USING (UID)
GROUP BY s.UID
"""


def user_txn_op_ratio(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Payments per operation for each labelled user; null if either count is 0."""
    counts = user_event_counts(spark, data_dir, population)
    return counts.select("UID", safe_ratio(F.col("txn_events").cast("double"),
                                           F.col("op_events")).alias("ratio"))


USER_TXN_OP_RATIO_SQL = f"""
SELECT UID, CAST(txn_events AS DOUBLE) / op_events AS ratio FROM ({USER_EVENT_COUNTS_SQL})
"""
