"""Per-user activity profile jobs: what each labelled user does.

Counts, distinct counts, amount and time statistics, category shares, null
profiles and top values per user, plus the two-level (user x day, user x
session) statistics. All results are long tables keyed by UID and the
attribute they describe.
"""

from __future__ import annotations

import functools
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.clock import with_time_fields
from riskweave.functions.stats import STAT4, STAT8, stats
from riskweave.functions.text import device_brand, safe_ratio, version_part
from riskweave.operators.events import (OP, SHARED_COLUMNS, TXN, events, spine, unified_events)
from riskweave.operators.profile import only_users, stat_block, top_value, unpivot
from riskweave.operators.sessions import session_table as build_session_table
from riskweave.operators.sessions import sessionize
from riskweave.plans import sql_fragments as Q
from riskweave.sources.schemas import OPERATIONS, TRANSACTIONS
from riskweave.sources.tables import Tables

TIME3 = ["hour", "minute", "hour_period"]
OP_PROFILE_COLUMNS = [c for c in OPERATIONS.names if c not in ("UID", "time")] + TIME3
TXN_PROFILE_COLUMNS = [c for c in TRANSACTIONS.names
                       if c not in ("UID", "time", "trans_amt", "bal")] + TIME3


def per_spine_user(job):
    """Run a per-user job over every user's events, then keep the spine's users.

    Aggregating first and restricting after means the restriction joins one
    row per user and attribute; restricting raw events first would send all
    of a heavy account's events through one join partition.
    """
    signature = inspect.signature(job)

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        bound = signature.bind(spark, data_dir, *args, **kwargs)
        bound.apply_defaults()
        population = bound.arguments.get("population", "train")
        out = job(*bound.args, **bound.kwargs)
        return only_users(out, spine(Tables(spark, data_dir, population).tag_train))
    return run



def _inputs(spark: SparkSession, data_dir: str, population: str = "train"):
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    return t, users, events(t.op_train), events(t.txn_train)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _events_sql(table: str) -> str:
    """Spine events of a log with hour, minute and hour_period, SQL side."""
    return f"(SELECT *, {Q.day_part('hour')} AS hour_period FROM {Q.timed(Q.spine_events(table))})"


# --- counts and distinct counts --------------------------------------------------------

@per_spine_user
def user_column_profile(spark: SparkSession, data_dir: str, population: str = "train",
                        brands: bool = False) -> DataFrame:
    """Per labelled user, log and column: recorded values and distinct values.

    With ``brands``, handset models (``device2``) are counted by brand, and a
    missing model is a brand of its own.
    """
    _, _, op, txn = _inputs(spark, data_dir, population)
    if brands:
        op, txn = (df.withColumn("device2", device_brand(F.col("device2"))) for df in (op, txn))
    parts = []
    for log, df, cols in (("op", op, OP_PROFILE_COLUMNS), ("txn", txn, TXN_PROFILE_COLUMNS)):
        long = unpivot(with_time_fields(df), ["UID"], cols)
        parts.append(long.groupBy("UID", "column")
                     .agg(F.count("value").alias("n_values"),
                          F.count_distinct("value").alias("n_distinct"))
                     .select("UID", F.lit(log).alias("log"), "column", "n_values", "n_distinct"))
    return _union(parts)


USER_COLUMN_PROFILE_SQL = f"""
SELECT UID, 'op' AS log, "column", count(value) AS n_values, count(DISTINCT value) AS n_distinct
FROM {Q.unpivot(_events_sql('op_train'), ['UID'], OP_PROFILE_COLUMNS)} GROUP BY ALL
UNION ALL
SELECT UID, 'txn' AS log, "column", count(value), count(DISTINCT value)
FROM {Q.unpivot(_events_sql('txn_train'), ['UID'], TXN_PROFILE_COLUMNS)} GROUP BY ALL
"""


def _stat_sql(x: str, names: list[str]) -> str:
    exprs = {
        "max": f"CAST(max({x}) AS DOUBLE)", "min": f"CAST(min({x}) AS DOUBLE)",
        "mean": f"avg({x})", "median": f"CAST(median({x}) AS DOUBLE)",
        "sum": f"CAST(coalesce(sum({x}), 0) AS DOUBLE)", "std": f"stddev_samp({x})",
        "skew": Q.adjusted_skew(x), "range": f"CAST(max({x}) - min({x}) AS DOUBLE)",
        "n": f"count({x})", "nd": f"count(DISTINCT {x})",
    }
    return ", ".join(f"{exprs[n]} AS {n}" for n in names)


# --- amounts and time ------------------------------------------------------------------

AMOUNT_MEASURES = ["trans_amt", "bal", "money1", "money2"]


@per_spine_user
def user_amount_stats(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: eight statistics of amount, balance, their sum and difference."""
    _, _, _, txn = _inputs(spark, data_dir, population)
    amounts = txn.select("UID", "trans_amt", "bal",
                         (F.col("bal") + F.col("trans_amt")).alias("money1"),
                         (F.col("bal") - F.col("trans_amt")).alias("money2"))
    long = unpivot(amounts, ["UID"], AMOUNT_MEASURES, name="measure", cast="double")
    return stat_block(long, ["UID", "measure"], STAT8)


USER_AMOUNT_STATS_SQL = f"""
SELECT UID, measure, {_stat_sql('value', STAT8)}
FROM {Q.unpivot(f"(SELECT UID, trans_amt, bal, bal + trans_amt AS money1, bal - trans_amt AS money2 FROM {Q.spine_events('txn_train')})", ['UID'], AMOUNT_MEASURES, 'DOUBLE', 'measure')}
GROUP BY UID, measure
"""

TIME_MEASURES = ["hour_period", "day", "hour", "period"]


def _sessionized_spine(t, users, cols: list[str] | None = None) -> DataFrame:
    unified = unified_events(t.op_train, t.txn_train, cols)
    return sessionize(unified)


@per_spine_user
def user_time_stats(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: eight statistics of day part, day, hour and session number."""
    t, users, _, _ = _inputs(spark, data_dir, population)
    long = unpivot(_sessionized_spine(t, users), ["UID"], TIME_MEASURES, name="measure",
                   cast="double")
    return stat_block(long, ["UID", "measure"], STAT8)


_SPINE_SESSIONIZED = f"(SELECT * FROM {Q.SESSIONIZED} WHERE UID IN (SELECT UID FROM tag_train))"

USER_TIME_STATS_SQL = f"""
SELECT UID, measure, {_stat_sql('value', STAT8)}
FROM {Q.unpivot(_SPINE_SESSIONIZED, ['UID'], TIME_MEASURES, 'DOUBLE', 'measure')}
GROUP BY UID, measure
"""

NUMERIC_MEASURES = ["day", "hour_period", "hour_period_as", "period"]
NUMERIC5 = ["n", "nd", "std", "skew", "range"]


@per_spine_user
def user_numeric_profile(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user and log: count, distinct, spread, skew and range of time
    slots, session numbers and (payments only) amounts and balance ratios."""
    t, users, _, _ = _inputs(spark, data_dir, population)
    unified = _sessionized_spine(t, users, ["trans_amt", "bal"])
    unified = unified.withColumn("bal_amt", safe_ratio(F.col("bal"), F.col("trans_amt")))
    parts = []
    for log, kind, measures in (("op", OP, NUMERIC_MEASURES),
                                ("txn", TXN, NUMERIC_MEASURES + ["trans_amt", "bal_amt"])):
        long = unpivot(unified.filter(F.col("type") == kind), ["UID"], measures,
                       name="measure", cast="double")
        parts.append(stat_block(long, ["UID", "measure"], NUMERIC5)
                     .select("UID", F.lit(log).alias("log"), "measure", *NUMERIC5))
    return _union(parts)


_SPINE_SESSIONIZED_AMT = (f"(SELECT *, CASE WHEN trans_amt <> 0 THEN bal / trans_amt END AS bal_amt "
                          f"FROM {Q.sessionized(['trans_amt', 'bal'])} "
                          f"WHERE UID IN (SELECT UID FROM tag_train))")

USER_NUMERIC_PROFILE_SQL = f"""
SELECT UID, 'op' AS log, measure, {_stat_sql('value', NUMERIC5)}
FROM {Q.unpivot(f"(SELECT * FROM {_SPINE_SESSIONIZED_AMT} WHERE type = 0)", ['UID'], NUMERIC_MEASURES, 'DOUBLE', 'measure')}
GROUP BY UID, measure
UNION ALL
SELECT UID, 'txn' AS log, measure, {_stat_sql('value', NUMERIC5)}
FROM {Q.unpivot(f"(SELECT * FROM {_SPINE_SESSIONIZED_AMT} WHERE type = 1)", ['UID'], NUMERIC_MEASURES + ['trans_amt', 'bal_amt'], 'DOUBLE', 'measure')}
GROUP BY UID, measure
"""

PAYMENT_MEASURES = ["trans_amt", "bal_amt", "hour_period", "period"]
STAT5 = [*STAT4, "sum"]


@per_spine_user
def user_payment_stats(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user with payments: extremes, mean, median and sum of amounts,
    balance ratios, day parts and session numbers."""
    t, users, _, _ = _inputs(spark, data_dir, population)
    paid = _sessionized_spine(t, users, ["trans_amt", "bal"]).filter(F.col("type") == TXN)
    paid = paid.withColumn("bal_amt", safe_ratio(F.col("bal"), F.col("trans_amt")))
    long = unpivot(paid, ["UID"], PAYMENT_MEASURES, name="measure", cast="double")
    return stat_block(long, ["UID", "measure"], STAT5)


USER_PAYMENT_STATS_SQL = f"""
SELECT UID, measure, {_stat_sql('value', STAT5)}
FROM {Q.unpivot(f"(SELECT * FROM {_SPINE_SESSIONIZED_AMT} WHERE type = 1)", ['UID'], PAYMENT_MEASURES, 'DOUBLE', 'measure')}
GROUP BY UID, measure
"""


# --- shares, nulls and top values --------------------------------------------------------

OP_SHARE_COLUMNS = ["mode", "success", "os", "major"]
TXN_SHARE_COLUMNS = ["channel", "amt_src1", "trans_type1", "trans_type2", "market_type"]


@per_spine_user
def user_category_shares(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Share of each labelled user's events taking each value of low-cardinality columns.

    Operations are counted against the user's rows with a recorded mode,
    payments against the user's payments; null values stay in the denominator.
    """
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    op = (t.op_train.filter(F.col("UID").isNotNull())
          .withColumn("major", version_part(F.col("version"), 1)))
    txn = events(t.txn_train)
    parts = []
    for log, df, cols, base in (("op", op, OP_SHARE_COLUMNS, F.count("mode")),
                                ("txn", txn, TXN_SHARE_COLUMNS, F.count("*"))):
        totals = df.groupBy("UID").agg(base.alias("_rows"))
        counts = (unpivot(df, ["UID"], cols).filter(F.col("value").isNotNull())
                  .groupBy("UID", "column", "value").agg(F.count("*").alias("_n")))
        parts.append(counts.join(totals, "UID")
                     .select("UID", F.lit(log).alias("log"), "column", "value",
                             safe_ratio(F.col("_n").cast("double"), F.col("_rows")).alias("share")))
    return _union(parts)


USER_CATEGORY_SHARES_SQL = f"""
WITH op AS (SELECT *, {Q.major('version')} AS major
            FROM op_train WHERE UID IN (SELECT UID FROM tag_train)),
txn AS {Q.spine_events('txn_train')},
opt AS (SELECT UID, count(mode) AS r FROM op GROUP BY UID),
txt AS (SELECT UID, count(*) AS r FROM txn GROUP BY UID)
SELECT c.UID, 'op' AS log, c."column", c.value, c.n / opt.r AS share
FROM (SELECT UID, "column", value, count(*) AS n FROM {Q.unpivot('op', ['UID'], OP_SHARE_COLUMNS)}
      WHERE value IS NOT NULL GROUP BY ALL) c JOIN opt USING (UID)
UNION ALL
SELECT c.UID, 'txn', c."column", c.value, c.n / txt.r
FROM (SELECT UID, "column", value, count(*) AS n FROM {Q.unpivot('txn', ['UID'], TXN_SHARE_COLUMNS)}
      WHERE value IS NOT NULL GROUP BY ALL) c JOIN txt USING (UID)
"""

OP_NULL_COLUMNS = ["device1", "device2", "device_code1", "device_code2", "device_code3",
                   "geo_code", "ip1", "ip1_sub", "mac1", "version", "mac2", "wifi"]
TXN_NULL_COLUMNS = ["device1", "device2", "device_code1", "device_code2", "device_code3",
                    "geo_code", "mac1", "code1", "trans_type2", "acc_id1", "acc_id2", "acc_id3",
                    "market_code", "market_type", "amt_src2"]


@per_spine_user
def user_null_profile(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user, log and attribute: missing values and their rate.

    Every labelled user gets a row per listed attribute; users without events
    get 0 and 0.
    """
    t, users, op, txn = _inputs(spark, data_dir, population)
    parts = []
    for log, df, cols in (("op", op, OP_NULL_COLUMNS), ("txn", txn, TXN_NULL_COLUMNS)):
        per_user = df.groupBy("UID").agg(F.count("*").alias("_rows"),
                                         *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = unpivot(users.join(per_user, "UID", "left"), ["UID", "_rows"], cols,
                       value="nulls", cast="bigint")
        parts.append(long.select(
            "UID", F.lit(log).alias("log"), "column",
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(safe_ratio(F.col("nulls").cast("double"), F.col("_rows")),
                       F.lit(0.0)).alias("rate")))
    return _union(parts)


def _null_profile_sql(table: str, log: str, cols: list[str]) -> str:
    counts = ", ".join(f"count(e.UID) FILTER (WHERE e.{c} IS NULL) AS {c}" for c in cols)
    wide = (f"(SELECT s.UID, count(e.UID) AS _rows, {counts} FROM {Q.SPINE} s "
            f"LEFT JOIN {Q.spine_events(table)} e USING (UID) GROUP BY s.UID)")
    return (f"SELECT UID, '{log}' AS log, \"column\", CAST(value AS BIGINT) AS nulls, "
            f"CASE WHEN _rows > 0 THEN value / _rows ELSE 0.0 END AS rate "
            f"FROM {Q.unpivot(wide, ['UID', '_rows'], cols, 'BIGINT')}")


USER_NULL_PROFILE_SQL = (_null_profile_sql("op_train", "op", OP_NULL_COLUMNS) + " UNION ALL "
                         + _null_profile_sql("txn_train", "txn", TXN_NULL_COLUMNS))

OP_TOP_COLUMNS = ["day", "hour", "device1", "device2", "device_code1", "device_code2",
                  "device_code3", "mac1", "mac2", "ip2", "wifi", "geo_code", "ip1_sub", "ip2_sub"]
TXN_TOP_COLUMNS = ["day", "hour", "merchant", "code1", "code2", "acc_id1", "device_code1",
                   "device_code2", "device_code3", "device1", "device2", "mac1", "amt_src2",
                   "acc_id2", "acc_id3", "geo_code", "market_code", "ip1_sub"]
NUMERIC_TOP = ["day", "hour"]


@per_spine_user
def user_top_values(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Each labelled user's most frequent value of device, network, account and time columns.

    Ties go to the smallest value: numerically for day and hour, else by
    text byte order.
    """
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    parts = []
    for log, df, cols in (("op", t.op_train, OP_TOP_COLUMNS), ("txn", t.txn_train, TXN_TOP_COLUMNS)):
        rows = with_time_fields(df.filter(F.col("UID").isNotNull()))
        numeric = F.when(F.col("column").isin(*NUMERIC_TOP), F.col("value").cast("double"))
        best = top_value(unpivot(rows, ["UID"], cols), ["UID", "column"], numeric)
        parts.append(best.select("UID", F.lit(log).alias("log"), "column", "value", "n"))
    return _union(parts)


def _top_sql(table: str, log: str, cols: list[str]) -> str:
    src = Q.timed(f"(SELECT * FROM {table} WHERE UID IN (SELECT UID FROM tag_train))")
    return f"""
    SELECT UID, '{log}' AS log, "column", value, n FROM (
      SELECT *, row_number() OVER (PARTITION BY UID, "column" ORDER BY n DESC,
               CASE WHEN "column" IN ('day', 'hour') THEN CAST(value AS DOUBLE) END,
               CAST(value AS BLOB)) AS rk
      FROM (SELECT UID, "column", value, count(*) AS n
            FROM {Q.unpivot(src, ['UID'], cols)} WHERE value IS NOT NULL GROUP BY ALL))
    WHERE rk = 1"""


USER_TOP_VALUES_SQL = (_top_sql("op_train", "op", OP_TOP_COLUMNS) + " UNION ALL "
                       + _top_sql("txn_train", "txn", TXN_TOP_COLUMNS))


def observed_brands(op: DataFrame, txn: DataFrame) -> DataFrame:
    """``(brand)``: every brand of both logs' events once."""
    both = events(op).select("device2").unionByName(events(txn).select("device2"))
    return both.select(device_brand(F.col("device2")).alias("brand")).distinct()


@per_spine_user
def user_brand_shares(spark: SparkSession, data_dir: str,
                      brands: list[str] | None = None, population: str = "train") -> DataFrame:
    """Share of each labelled user's events made from each listed handset brand.

    ``brands`` defaults to every brand observed in the training logs (for
    either population, so both get the same columns); a listed brand the user
    never used gets share 0.
    """
    _, users, op, txn = _inputs(spark, data_dir, population)
    if brands is None:
        train = Tables(spark, data_dir)
        listed = observed_brands(train.op_train, train.txn_train)
    else:
        listed = spark.createDataFrame([(b,) for b in brands], "brand string")
    rows = (op.select("UID", "device2").unionByName(txn.select("UID", "device2"))
            .select("UID", device_brand(F.col("device2")).alias("brand")))
    per_brand = rows.groupBy("UID", "brand").agg(F.count("*").alias("n"))
    per_user = only_users(per_brand.groupBy("UID").agg(F.sum("n").alias("_rows")), users)
    return (per_user.crossJoin(listed).join(per_brand, ["UID", "brand"], "left")
            .select("UID", "brand", (F.coalesce("n", F.lit(0)) / F.col("_rows")).alias("share")))


USER_BRAND_SHARES_SQL = f"""
WITH ev AS (SELECT UID, {Q.brand('device2')} AS brand FROM (
              SELECT UID, device2 FROM {Q.spine_events('op_train')}
              UNION ALL SELECT UID, device2 FROM {Q.spine_events('txn_train')})),
vocab AS (SELECT DISTINCT {Q.brand('device2')} AS brand FROM (
              SELECT device2 FROM op_train WHERE UID IS NOT NULL AND day IS NOT NULL
              UNION ALL SELECT device2 FROM txn_train WHERE UID IS NOT NULL AND day IS NOT NULL)),
tot AS (SELECT UID, count(*) AS r FROM ev GROUP BY UID),
cnt AS (SELECT UID, brand, count(*) AS n FROM ev GROUP BY ALL)
SELECT tot.UID, vocab.brand, coalesce(cnt.n, 0) / tot.r AS share
FROM tot CROSS JOIN vocab LEFT JOIN cnt ON cnt.UID = tot.UID AND cnt.brand = vocab.brand
"""


# --- user x day ------------------------------------------------------------------------

def _logs(op: DataFrame, txn: DataFrame):
    return (("op", op), ("txn", txn))


@per_spine_user
def daily_hour_span(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user and log: the widest span of active hours within one day."""
    _, _, op, txn = _inputs(spark, data_dir, population)
    parts = []
    for log, df in _logs(op, txn):
        daily = (with_time_fields(df).filter(F.col("hour").isNotNull())
                 .groupBy("UID", "day").agg((F.max("hour") - F.min("hour")).alias("_span")))
        parts.append(daily.groupBy("UID").agg(F.max("_span").cast("int").alias("span"))
                     .select("UID", F.lit(log).alias("log"), "span"))
    return _union(parts)


def _daily_span_sql(table: str, log: str) -> str:
    return (f"SELECT UID, '{log}' AS log, CAST(max(s) AS INTEGER) AS span FROM ("
            f"SELECT UID, day, max(hour) - min(hour) AS s FROM {Q.timed(Q.spine_events(table))} "
            f"WHERE hour IS NOT NULL GROUP BY UID, day) GROUP BY UID")


DAILY_HOUR_SPAN_SQL = (_daily_span_sql("op_train", "op") + " UNION ALL "
                       + _daily_span_sql("txn_train", "txn"))


@per_spine_user
def daily_activity(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user and log: most, fewest and mean events on active days."""
    _, _, op, txn = _inputs(spark, data_dir, population)
    parts = []
    for log, df in _logs(op, txn):
        daily = df.groupBy("UID", "day").agg(F.count("*").alias("_n"))
        parts.append(daily.groupBy("UID").agg(F.max("_n").alias("max"), F.min("_n").alias("min"),
                                              F.avg("_n").alias("mean"))
                     .select("UID", F.lit(log).alias("log"), "max", "min", "mean"))
    return _union(parts)


def _daily_activity_sql(table: str, log: str) -> str:
    return (f"SELECT UID, '{log}' AS log, max(n) AS max, min(n) AS min, avg(n) AS mean FROM ("
            f"SELECT UID, day, count(*) AS n FROM {Q.spine_events(table)} GROUP BY UID, day) "
            f"GROUP BY UID")


DAILY_ACTIVITY_SQL = (_daily_activity_sql("op_train", "op") + " UNION ALL "
                      + _daily_activity_sql("txn_train", "txn"))

OP_DAILY_NULL_COLUMNS = ["device1", "device2", "device_code1", "device_code2", "device_code3",
                         "geo_code", "ip1", "ip1_sub", "mac1", "success", "version", "mac2",
                         "ip2", "ip2_sub", "wifi"]
TXN_DAILY_NULL_COLUMNS = ["code1", "code2", "acc_id1", "acc_id2", "acc_id3", "device_code1",
                          "device_code2", "device_code3", "device1", "mac1", "ip1", "amt_src2",
                          "geo_code", "trans_type2", "market_code"]


@per_spine_user
def daily_null_stats(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user, log and attribute: total, per-day, rate, daily max and min of nulls.

    In the operation log device2 is first replaced by its brand (null becomes
    'Nan'), so its null counts are 0.
    """
    _, _, op, txn = _inputs(spark, data_dir, population)
    op = op.withColumn("device2", device_brand(F.col("device2")))
    parts = []
    for log, df, cols in (("op", op, OP_DAILY_NULL_COLUMNS), ("txn", txn, TXN_DAILY_NULL_COLUMNS)):
        daily = df.groupBy("UID", "day").agg(
            F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        per_user = daily.groupBy("UID").agg(
            F.sum("_n").alias("_events"), F.count("*").alias("_days"),
            *[F.struct(F.sum(c).alias("total"), F.max(c).alias("day_max"),
                       F.min(c).alias("day_min")).alias(c) for c in cols])
        long = per_user.select("UID", "_events", "_days", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}.*")) for c in cols])))
        parts.append(long.select(
            "UID", F.lit(log).alias("log"), "column", "total",
            (F.col("total") / F.col("_days")).alias("per_day"),
            (F.col("total") / F.col("_events")).alias("rate"), "day_max", "day_min"))
    return _union(parts)


def _daily_null_sql(table: str, log: str, cols: list[str], brand_device2: bool) -> str:
    src = Q.spine_events(table)
    if brand_device2:
        src = f"(SELECT * REPLACE ({Q.brand('device2')} AS device2) FROM {src})"
    flags = ", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in cols)
    long = Q.unpivot(f"(SELECT UID, day, {flags} FROM {src})", ["UID", "day"], cols, "INTEGER")
    return f"""
    SELECT UID, '{log}' AS log, "column", CAST(sum(n) AS BIGINT) AS total,
           sum(n) / count(*) AS per_day, sum(n) / sum(e) AS rate,
           max(n) AS day_max, min(n) AS day_min
    FROM (SELECT UID, day, "column", sum(value) AS n, count(*) AS e FROM {long} GROUP BY ALL)
    GROUP BY UID, "column" """


DAILY_NULL_STATS_SQL = (_daily_null_sql("op_train", "op", OP_DAILY_NULL_COLUMNS, True)
                        + " UNION ALL "
                        + _daily_null_sql("txn_train", "txn", TXN_DAILY_NULL_COLUMNS, False))

DAY6 = ["max", "min", "mean", "median", "std", "skew"]


@per_spine_user
def daily_merchant_stats(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: spread of daily payment counts and of daily distinct merchants."""
    _, _, _, txn = _inputs(spark, data_dir, population)
    daily = txn.groupBy("UID", "day").agg(F.count("*").cast("double").alias("count"),
                                          F.count_distinct("merchant").cast("double").alias("merchants"))
    long = unpivot(daily, ["UID"], ["count", "merchants"], name="measure", cast="double")
    return stat_block(long, ["UID", "measure"], DAY6)


DAILY_MERCHANT_STATS_SQL = f"""
SELECT UID, measure, {_stat_sql('value', DAY6)}
FROM {Q.unpivot(f"(SELECT UID, day, count(*) AS count, count(DISTINCT merchant) AS merchants FROM {Q.spine_events('txn_train')} GROUP BY UID, day)", ['UID'], ['count', 'merchants'], 'DOUBLE', 'measure')}
GROUP BY UID, measure
"""


# --- user x session ----------------------------------------------------------------------

def _spine_sessions(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    t, users, _, _ = _inputs(spark, data_dir, population)
    return build_session_table(unified_events(t.op_train, t.txn_train))


@per_spine_user
def session_sizes(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: size statistics of sessions in operations, payments and both.

    A session with no event of a kind is skipped for that kind.
    """
    sessions = _spine_sessions(spark, data_dir, population)
    long = sessions.select("UID", F.inline(F.array(
        F.struct(F.lit("op").alias("kind"), F.col("op_events").alias("n")),
        F.struct(F.lit("txn").alias("kind"), F.col("txn_events").alias("n")),
        F.struct(F.lit("all").alias("kind"), F.col("events").alias("n")))))
    return stat_block(long.filter(F.col("n") > 0), ["UID", "kind"], STAT4, value="n")


_SESSIONS_SQL = f"""(SELECT UID, period, sum(op_n) AS op_events, sum(txn_n) AS txn_events,
    sum(op_n + txn_n) AS events FROM {Q.MINUTE_SESSIONS}
    WHERE UID IN (SELECT UID FROM tag_train) GROUP BY UID, period)"""

SESSION_SIZES_SQL = f"""
SELECT UID, kind, {_stat_sql('n', STAT4)} FROM (
  SELECT UID, 'op' AS kind, op_events AS n FROM {_SESSIONS_SQL}
  UNION ALL SELECT UID, 'txn', txn_events FROM {_SESSIONS_SQL}
  UNION ALL SELECT UID, 'all', events FROM {_SESSIONS_SQL})
WHERE n > 0 GROUP BY UID, kind
"""


@per_spine_user
def session_txn_ratio(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: statistics of payments per operation over mixed sessions."""
    sessions = _spine_sessions(spark, data_dir, population)
    mixed = (sessions.filter((F.col("op_events") > 0) & (F.col("txn_events") > 0))
             .withColumn("ratio", F.col("txn_events") / F.col("op_events")))
    return stat_block(mixed, ["UID"], STAT4, value="ratio")


SESSION_TXN_RATIO_SQL = f"""
SELECT UID, {_stat_sql('txn_events / op_events', STAT4)} FROM {_SESSIONS_SQL}
WHERE op_events > 0 AND txn_events > 0 GROUP BY UID
"""


@per_spine_user
def session_diversity(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user and shared attribute: statistics of distinct values per session."""
    t, users, _, _ = _inputs(spark, data_dir, population)
    rows = _sessionized_spine(t, users, SHARED_COLUMNS).filter(F.col("period").isNotNull())
    per_session = (unpivot(rows, ["UID", "period"], SHARED_COLUMNS)
                   .groupBy("UID", "period", "column")
                   .agg(F.count_distinct("value").cast("double").alias("nd")))
    return stat_block(per_session, ["UID", "column"], STAT4, value="nd")


SESSION_DIVERSITY_SQL = f"""
SELECT UID, "column", {_stat_sql('nd', STAT4)} FROM (
  SELECT UID, period, "column", count(DISTINCT value) AS nd
  FROM {Q.unpivot(f"(SELECT * FROM {Q.sessionized(SHARED_COLUMNS)} WHERE period IS NOT NULL AND UID IN (SELECT UID FROM tag_train))", ['UID', 'period'], SHARED_COLUMNS)}
  GROUP BY ALL) GROUP BY UID, "column"
"""


@per_spine_user
def daily_diversity(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user and shared attribute: statistics of distinct values per active day."""
    t, users, _, _ = _inputs(spark, data_dir, population)
    rows = unified_events(t.op_train, t.txn_train, SHARED_COLUMNS)
    per_day = (unpivot(rows, ["UID", "day"], SHARED_COLUMNS)
               .groupBy("UID", "day", "column")
               .agg(F.count_distinct("value").cast("double").alias("nd")))
    return stat_block(per_day, ["UID", "column"], STAT4, value="nd")


DAILY_DIVERSITY_SQL = f"""
SELECT UID, "column", {_stat_sql('nd', STAT4)} FROM (
  SELECT UID, day, "column", count(DISTINCT value) AS nd
  FROM {Q.unpivot(f"(SELECT * FROM {Q.unified(SHARED_COLUMNS)} WHERE UID IN (SELECT UID FROM tag_train))", ['UID', 'day'], SHARED_COLUMNS)}
  GROUP BY ALL) GROUP BY UID, "column"
"""
