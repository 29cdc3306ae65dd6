"""Context jobs: how crowded and varied the entities and time slots a user touches are.

Inner statistics are taken per key value over every user's training events of
one log (repeats count, null keys and values skipped); each labelled user then
gets the event-weighted mean (or std) over the user's events with that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import safe_ratio
from riskweave.operators.context import key_context
from riskweave.operators.events import OP, TXN, events, spine, unified_events
from riskweave.operators.sessions import sessionize
from riskweave.plans import sql_fragments as Q
from riskweave.sources.tables import Tables

# Categorical columns of each log that context statistics describe.
OP_CATEGORIES = ["device1", "device2", "device_code1", "device_code2", "device_code3", "geo_code",
                 "ip1", "ip1_sub", "mac1", "mode", "success", "os", "version", "mac2", "wifi"]
TXN_CATEGORIES = ["device1", "device2", "device_code1", "device_code2", "device_code3",
                  "geo_code", "ip1", "ip1_sub", "mac1", "channel", "amt_src1", "amt_src2",
                  "merchant", "code1", "trans_type1", "trans_type2", "acc_id1", "acc_id2",
                  "acc_id3", "market_code", "market_type"]
OP_ENTITY_KEYS = ["ip1", "mac1", "mac2", "geo_code", "os", "mode", "success"]
TXN_ENTITY_KEYS = ["merchant", "ip1", "mac1", "geo_code", "channel", "device2"]
TIME_KEYS = ["period", "hour_period", "hour_period_as"]
OP_TIME_COLUMNS = ["mode", "os", "success", "version", "wifi", "ip1", "mac1"]
TXN_TIME_COLUMNS = ["channel", "merchant", "ip1", "mac1", "market_code", "market_type",
                    "trans_type1", "device2", "acc_id1", "acc_id2"]
SESSION_KEYS = ["day", "hour_period_as", "hour_period"]
TIME_MEASURES = ["day", "hour_period", "hour_period_as", "period"]
OP_TIME_KEYS = ["ip1", "mac1", "mac2", "mode", "os", "success", "device2"]
NUMERIC_KEYS = ["merchant", "ip1", "mac1", "hour_period", "period", "hour_period_as",
                "market_code", "market_type"]
NUMERIC_MEASURES = ["trans_amt", "bal", "bal_amt", "day", "hour_period", "hour_period_as", "period"]
# (key, measure) pairs left out of the numeric context: a time measure by itself
# or by a coarser slot of the same time.
NUMERIC_SKIPPED = {("period", "period"), ("hour_period", "period"), ("hour_period_as", "period"),
                   ("hour_period", "hour_period"), ("hour_period_as", "hour_period"),
                   ("hour_period_as", "hour_period_as")}
NUMERIC_PAIRS = [(k, m) for k in NUMERIC_KEYS for m in NUMERIC_MEASURES
                 if (k, m) not in NUMERIC_SKIPPED]
# Inner max, min, sum and mean are left out for these measures.
SLOT_MEASURES = ["day", "hour_period_as"]

# Null-count pairs: key -> columns whose nulls are counted on each key value.
TXN_NULL_PAIRS = {
    "acc_id1": ["code1", "device_code1", "device_code2", "mac1", "acc_id2", "market_code"],
    "acc_id2": ["device_code1", "device_code2", "mac1", "geo_code"],
    "amt_src1": ["acc_id1", "device_code1", "device_code2", "device1", "mac1", "ip1", "amt_src2",
                 "acc_id2", "geo_code", "trans_type2", "market_code"],
    "merchant": ["code1", "acc_id2", "acc_id3"],
    "channel": ["market_type", "trans_type2", "geo_code", "acc_id1", "device_code1",
                "device_code2", "device_code3", "device1", "device2", "amt_src2", "acc_id2", "ip1"],
    "ip1": ["market_type", "mac1", "geo_code", "device1", "device_code1", "device_code2",
            "device_code3"],
    "mac1": ["market_type"],
    "device_code1": ["market_type"],
    "code1": ["acc_id1", "amt_src2", "trans_type2", "market_code"],
}
OP_NULL_PAIRS = {
    "version": ["device2", "device_code3", "mac1", "wifi", "geo_code"],
    "ip1": ["wifi", "device2"],
}


def _pairs(keys: list[str], cols: list[str]) -> list[tuple[str, str]]:
    return [(k, c) for k in keys for c in cols if c != k]


def _sessionized_logs(t: Tables, op_cols: list[str], txn_cols: list[str]):
    """All users' events of both logs with time fields and session numbers, split by log."""
    cols = list(dict.fromkeys(op_cols + txn_cols))
    both = sessionize(unified_events(t.op_train, t.txn_train, cols))
    return (both.filter(F.col("type") == OP), both.filter(F.col("type") == TXN))


def _with_log(df: DataFrame, log: str) -> DataFrame:
    return df.withColumn("log", F.lit(log))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- entity context ------------------------------------------------------------------

def entity_context_op(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: count and variety of attribute values on the IPs, devices
    and categories the user's operations touch."""
    t = Tables(spark, data_dir, population)
    out = key_context(events(t.op_train), _pairs(OP_ENTITY_KEYS, OP_CATEGORIES),
                      ["count", "nd"], spine(t.tag_train), apart=t.apart)
    return out.select("UID", "key", "column", "count_mean", "nd_mean")


def entity_context_txn(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: count and variety of attribute values on the merchants, IPs
    and devices the user's payments touch."""
    t = Tables(spark, data_dir, population)
    out = key_context(events(t.txn_train), _pairs(TXN_ENTITY_KEYS, TXN_CATEGORIES),
                      ["count", "nd"], spine(t.tag_train), apart=t.apart)
    return out.select("UID", "key", "column", "count_mean", "nd_mean")


def _sharing(t: Tables, rows: DataFrame, keys: list[str]) -> DataFrame:
    out = key_context(rows, [(k, "UID") for k in keys], ["count", "nd"], spine(t.tag_train), apart=t.apart)
    return out.select("UID", "key", F.col("count_mean").alias("events_mean"),
                      F.col("nd_mean").alias("users_mean"))


def entity_sharing_op(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: events and distinct users on the IPs, devices and categories
    of the user's operations."""
    t = Tables(spark, data_dir, population)
    return _sharing(t, events(t.op_train), OP_ENTITY_KEYS)


def entity_sharing_txn(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: payments and distinct users on the merchants, IPs and devices
    of the user's payments."""
    t = Tables(spark, data_dir, population)
    return _sharing(t, events(t.txn_train), TXN_ENTITY_KEYS)


# --- time context ------------------------------------------------------------------

def time_context(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: how busy and varied the user's session ordinals, day parts
    and day slots are across all users."""
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    op, txn = _sessionized_logs(t, OP_TIME_COLUMNS, TXN_TIME_COLUMNS)
    parts = [_with_log(key_context(rows, _pairs(TIME_KEYS, cols), ["count", "nd"], users, apart=t.apart), log)
             for log, rows, cols in (("op", op, OP_TIME_COLUMNS), ("txn", txn, TXN_TIME_COLUMNS))]
    return _union(parts).select("UID", "log", "key", "column", "count_mean", "nd_mean")


def session_context(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: how many sessions and session ordinals share the user's
    days, day slots and day parts."""
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    op, txn = _sessionized_logs(t, [], [])
    parts = [_with_log(key_context(rows, [(k, "period") for k in SESSION_KEYS],
                                   ["count", "nd"], users, apart=t.apart), log)
             for log, rows in (("op", op), ("txn", txn))]
    return _union(parts).select("UID", "log", "key", "count_mean", "nd_mean")


def _blank_slots(df: DataFrame, cols: list[str]) -> DataFrame:
    slot = F.col("measure").isin(*SLOT_MEASURES)
    return df.withColumns({c: F.when(~slot, F.col(c)) for c in cols})


def entity_time_context(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: how spread in time the activity on the user's IPs, devices
    and categories is."""
    t = Tables(spark, data_dir, population)
    op, _ = _sessionized_logs(t, OP_TIME_KEYS, [])
    out = key_context(op, _pairs(OP_TIME_KEYS, TIME_MEASURES),
                      ["std", "nd", "max", "min", "sum", "mean"], spine(t.tag_train), "double", apart=t.apart)
    out = (out.withColumnRenamed("column", "measure")
           .withColumnRenamed("mean_mean", "avg_mean"))
    out = _blank_slots(out, ["max_mean", "min_mean", "sum_mean", "avg_mean"])
    return out.select("UID", "key", "measure", "std_mean", "nd_mean", "max_mean", "min_mean",
                      "sum_mean", "avg_mean")


def _numeric_rows(t: Tables) -> DataFrame:
    _, txn = _sessionized_logs(t, [], ["merchant", "ip1", "mac1", "market_code", "market_type",
                                       "trans_amt", "bal"])
    return txn.withColumn("bal_amt", safe_ratio(F.col("bal"), F.col("trans_amt")))


def numeric_context(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: amount and time statistics of the payments on the user's
    merchants, IPs, devices, promotions and time slots."""
    t = Tables(spark, data_dir, population)
    out = key_context(_numeric_rows(t), NUMERIC_PAIRS,
                      ["count", "nd", "std", "max", "min", "sum", "mean"],
                      spine(t.tag_train), "double", apart=t.apart)
    out = (out.withColumnRenamed("column", "measure")
           .withColumnRenamed("mean_mean", "avg_mean"))
    out = _blank_slots(out, ["max_mean", "min_mean", "sum_mean", "avg_mean"])
    return out.select("UID", "key", "measure", "count_mean", "nd_mean", "std_mean", "max_mean",
                      "min_mean", "sum_mean", "avg_mean")


def context_dispersion(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: how much the numeric context statistics vary across the
    user's payments (sample std, each payment counted once)."""
    t = Tables(spark, data_dir, population)
    out = key_context(_numeric_rows(t), NUMERIC_PAIRS, ["count", "nd", "std"],
                      spine(t.tag_train), "double", outer="std", apart=t.apart)
    return out.select("UID", "key", F.col("column").alias("measure"), "count_std", "nd_std",
                      "std_std")


def null_context(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: missing attribute values on the accounts, merchants,
    channels, IPs and versions the user touches."""
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    parts = []
    for log, rows, spec in (("txn", events(t.txn_train), TXN_NULL_PAIRS),
                            ("op", events(t.op_train), OP_NULL_PAIRS)):
        pairs = [(k, c) for k, cols in spec.items() for c in cols]
        parts.append(_with_log(key_context(rows, pairs, ["nulls"], users, apart=t.apart), log))
    return _union(parts).select("UID", "log", "key", "column", "nulls_mean")


def context_load_ratio(spark: SparkSession, data_dir: str, population: str = "train") -> DataFrame:
    """Per labelled user: payment load versus operation load in the user's session
    ordinals and day slots (mean channel count over mean mode count)."""
    t = Tables(spark, data_dir, population)
    users = spine(t.tag_train)
    op, txn = _sessionized_logs(t, ["mode"], ["channel"])
    keys = ["period", "hour_period_as"]
    txn_load = key_context(txn, [(k, "channel") for k in keys], ["count"], users, apart=t.apart)
    op_load = key_context(op, [(k, "mode") for k in keys], ["count"], users, apart=t.apart)
    grid = users.select("UID", F.explode(F.array(*[F.lit(k) for k in keys])).alias("key"))
    return (grid.join(txn_load.select("UID", "key", F.col("count_mean").alias("_txn")),
                      ["UID", "key"], "left")
            .join(op_load.select("UID", "key", F.col("count_mean").alias("_op")),
                  ["UID", "key"], "left")
            .select("UID", "key", safe_ratio(F.col("_txn"), F.col("_op")).alias("ratio")))


# --- reference SQL --------------------------------------------------------------------

def _events_sql(cols: list[str], kind: int | None = None, extra: str = "") -> str:
    src = Q.sessionized(cols)
    where = f"WHERE type = {kind}" if kind is not None else ""
    return f"(SELECT *{extra} FROM {src} {where})"


def _long_sql(source: str, pairs: list[tuple[str, str]], value_type: str = "VARCHAR") -> str:
    parts = [f"SELECT UID, '{k}' AS key, CAST({k} AS VARCHAR) AS kv, '{c}' AS \"column\", "
             f"CAST({c} AS {value_type}) AS value FROM ev" for k, c in pairs]
    return f"(SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE kv IS NOT NULL)"


_INNER_SQL = {
    "count": "CAST(count(value) AS DOUBLE)", "nd": "CAST(count(DISTINCT value) AS DOUBLE)",
    "nulls": "CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE)", "std": "stddev_samp(value)",
    "max": "max(value)", "min": "min(value)", "sum": "coalesce(sum(value), 0)", "mean": "avg(value)",
}


def context_sql(source: str, pairs: list[tuple[str, str]], stats: list[str],
                value_type: str = "VARCHAR", outer: str = "mean") -> str:
    """Per-event formulation: join every event to its key value's inner statistics
    and aggregate over the user's events."""
    inner = ", ".join(f"{_INNER_SQL[s]} AS {s}" for s in stats)
    agg = "avg" if outer == "mean" else "stddev_samp"
    outs = ", ".join(f"{agg}(i.{s}) AS {s}_{outer}" for s in stats)
    return f"""
    (WITH ev AS {source},
    lg AS {_long_sql(source, pairs, value_type)},
    inner_stats AS (SELECT key, kv, "column", {inner} FROM lg GROUP BY ALL)
    SELECT l.UID, l.key, l."column", {outs}
    FROM lg l JOIN inner_stats i USING (key, kv, "column")
    WHERE l.UID IN (SELECT UID FROM tag_train) GROUP BY ALL)"""


_OP_EVENTS = "(SELECT * FROM op_train WHERE UID IS NOT NULL AND day IS NOT NULL)"
_TXN_EVENTS = "(SELECT * FROM txn_train WHERE UID IS NOT NULL AND day IS NOT NULL)"

ENTITY_CONTEXT_OP_SQL = ("SELECT UID, key, \"column\", count_mean, nd_mean FROM "
                         + context_sql(_OP_EVENTS, _pairs(OP_ENTITY_KEYS, OP_CATEGORIES), ["count", "nd"]))
ENTITY_CONTEXT_TXN_SQL = ("SELECT UID, key, \"column\", count_mean, nd_mean FROM "
                          + context_sql(_TXN_EVENTS, _pairs(TXN_ENTITY_KEYS, TXN_CATEGORIES), ["count", "nd"]))
ENTITY_SHARING_OP_SQL = ("SELECT UID, key, count_mean AS events_mean, nd_mean AS users_mean FROM "
                         + context_sql(_OP_EVENTS, [(k, "UID") for k in OP_ENTITY_KEYS], ["count", "nd"]))
ENTITY_SHARING_TXN_SQL = ("SELECT UID, key, count_mean AS events_mean, nd_mean AS users_mean FROM "
                          + context_sql(_TXN_EVENTS, [(k, "UID") for k in TXN_ENTITY_KEYS], ["count", "nd"]))
TIME_CONTEXT_SQL = (
    "SELECT UID, 'op' AS log, key, \"column\", count_mean, nd_mean FROM "
    + context_sql(_events_sql(OP_TIME_COLUMNS + TXN_TIME_COLUMNS, 0), _pairs(TIME_KEYS, OP_TIME_COLUMNS), ["count", "nd"])
    + " UNION ALL SELECT UID, 'txn' AS log, key, \"column\", count_mean, nd_mean FROM "
    + context_sql(_events_sql(OP_TIME_COLUMNS + TXN_TIME_COLUMNS, 1), _pairs(TIME_KEYS, TXN_TIME_COLUMNS), ["count", "nd"]))
SESSION_CONTEXT_SQL = (
    "SELECT UID, 'op' AS log, key, count_mean, nd_mean FROM "
    + context_sql(_events_sql([], 0), [(k, "period") for k in SESSION_KEYS], ["count", "nd"])
    + " UNION ALL SELECT UID, 'txn' AS log, key, count_mean, nd_mean FROM "
    + context_sql(_events_sql([], 1), [(k, "period") for k in SESSION_KEYS], ["count", "nd"]))
_SLOT = "\"column\" IN ('day', 'hour_period_as')"
ENTITY_TIME_CONTEXT_SQL = (
    f"SELECT UID, key, \"column\" AS measure, std_mean, nd_mean, "
    f"CASE WHEN NOT {_SLOT} THEN max_mean END AS max_mean, "
    f"CASE WHEN NOT {_SLOT} THEN min_mean END AS min_mean, "
    f"CASE WHEN NOT {_SLOT} THEN sum_mean END AS sum_mean, "
    f"CASE WHEN NOT {_SLOT} THEN mean_mean END AS avg_mean FROM "
    + context_sql(_events_sql(OP_TIME_KEYS, 0), _pairs(OP_TIME_KEYS, TIME_MEASURES),
                  ["std", "nd", "max", "min", "sum", "mean"], "DOUBLE"))
_NUMERIC_SRC = _events_sql(["merchant", "ip1", "mac1", "market_code", "market_type", "trans_amt", "bal"], 1,
                           ", CASE WHEN trans_amt <> 0 THEN bal / trans_amt END AS bal_amt")
NUMERIC_CONTEXT_SQL = (
    f"SELECT UID, key, \"column\" AS measure, count_mean, nd_mean, std_mean, "
    f"CASE WHEN NOT {_SLOT} THEN max_mean END AS max_mean, "
    f"CASE WHEN NOT {_SLOT} THEN min_mean END AS min_mean, "
    f"CASE WHEN NOT {_SLOT} THEN sum_mean END AS sum_mean, "
    f"CASE WHEN NOT {_SLOT} THEN mean_mean END AS avg_mean FROM "
    + context_sql(_NUMERIC_SRC, NUMERIC_PAIRS, ["count", "nd", "std", "max", "min", "sum", "mean"], "DOUBLE"))
CONTEXT_DISPERSION_SQL = (
    "SELECT UID, key, \"column\" AS measure, count_std, nd_std, std_std FROM "
    + context_sql(_NUMERIC_SRC, NUMERIC_PAIRS, ["count", "nd", "std"], "DOUBLE", outer="std"))
NULL_CONTEXT_SQL = (
    "SELECT UID, 'txn' AS log, key, \"column\", nulls_mean FROM "
    + context_sql(_TXN_EVENTS, [(k, c) for k, cs in TXN_NULL_PAIRS.items() for c in cs], ["nulls"])
    + " UNION ALL SELECT UID, 'op' AS log, key, \"column\", nulls_mean FROM "
    + context_sql(_OP_EVENTS, [(k, c) for k, cs in OP_NULL_PAIRS.items() for c in cs], ["nulls"]))
CONTEXT_LOAD_RATIO_SQL = f"""
WITH t AS {context_sql(_events_sql(['mode', 'channel'], 1), [('period', 'channel'), ('hour_period_as', 'channel')], ['count'])},
o AS {context_sql(_events_sql(['mode', 'channel'], 0), [('period', 'mode'), ('hour_period_as', 'mode')], ['count'])},
g AS (SELECT UID, key FROM {Q.SPINE} CROSS JOIN (VALUES ('period'), ('hour_period_as')) k(key))
SELECT g.UID, g.key, CASE WHEN o.count_mean <> 0 THEN t.count_mean / o.count_mean END AS ratio
FROM g LEFT JOIN t USING (UID, key) LEFT JOIN o USING (UID, key)
"""
