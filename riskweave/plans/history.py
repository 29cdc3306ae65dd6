"""Historical payment rate of shared attribute values.

For each device, network or place value and day, the rate is the share of
payments among that value's events on earlier days: a value that mostly paid
in the past is a cash-out point. Day 1 uses its own events, and a value with
no earlier events has rate 0. Rates are rounded to 5 places in double
arithmetic: times 100000, to the nearest whole number (half to even), divided
by 100000.

Plan shape: events become daily counts per (column, value, day) with
map-side partial counts, so the running window per value sees at most one row
per day; user events are reduced to (UID, column, value, day, n) before they
meet the rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.events import SHARED_COLUMNS, TXN, events, spine, unify_logs
from riskweave.plans import sql_fragments as Q
from riskweave.sources.tables import Tables


def _long_events(unified: DataFrame, cols: list[str]) -> DataFrame:
    """(UID, type, day, column, value) per event and column with a non-null value."""
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
               for c in cols]
    return (unified.select("UID", "type", "day", F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))


def daily_rates(long: DataFrame) -> DataFrame:
    """(column, value, day, rate) from (column, value, day, type) event rows."""
    daily = long.groupBy("column", "value", "day").agg(
        F.count("*").alias("events"), F.count_if(F.col("type") == TXN).alias("txns"))
    before = Window.partitionBy("column", "value").orderBy("day").rangeBetween(
        Window.unboundedPreceding, -1)
    prev_events = F.sum("events").over(before)
    prev_txns = F.sum("txns").over(before)
    rate = (F.when(F.col("day") == 1, F.col("txns") / F.col("events"))
            .when(prev_events > 0, prev_txns / prev_events)
            .otherwise(F.lit(0.0)))
    return daily.select("column", "value", "day", (F.rint(rate * 100000) / 100000).alias("rate"))


def historical_txn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared attribute value and day: payments' share of the value's earlier events."""
    t = Tables(spark, data_dir)
    unified = events(unify_logs(t.op_train, t.txn_train, SHARED_COLUMNS))
    return daily_rates(_long_events(unified, SHARED_COLUMNS))


_DAILY_SQL = f"""
(SELECT "column", value, day, count(*) AS events, count(*) FILTER (WHERE type = 1) AS txns
 FROM (SELECT * FROM {Q.unpivot(
     "(SELECT UID, 0 AS type, day, " + ", ".join(SHARED_COLUMNS) + " FROM op_train "
     "UNION ALL SELECT UID, 1 AS type, day, " + ", ".join(SHARED_COLUMNS) + " FROM txn_train)",
     ["UID", "type", "day"], SHARED_COLUMNS)})
 WHERE value IS NOT NULL AND UID IS NOT NULL AND day IS NOT NULL
 GROUP BY "column", value, day)"""

HISTORICAL_TXN_RATE_SQL = f"""
SELECT "column", value, day,
       round_even(CAST(CASE WHEN day = 1 THEN txns / events
                            WHEN coalesce(pe, 0) > 0 THEN pt / pe ELSE 0.0 END AS DOUBLE) * 100000, 0) / 100000 AS rate
FROM (SELECT *, sum(events) OVER w AS pe, sum(txns) OVER w AS pt FROM {_DAILY_SQL}
      WINDOW w AS (PARTITION BY "column", value ORDER BY day
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""


def historical_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user and attribute: max, min, mean and most common historical rate.

    Statistics are taken over the user's events (both logs, repeats count);
    tied most-common rates are averaged.
    """
    t = Tables(spark, data_dir)
    unified = events(unify_logs(t.op_train, t.txn_train, SHARED_COLUMNS))
    long = _long_events(unified, SHARED_COLUMNS)
    rates = daily_rates(long)
    user_cells = (long.groupBy("UID", "column", "value", "day").agg(F.count("*").alias("n"))
                  .join(spine(t.tag_train), "UID", "left_semi"))
    per_rate = (user_cells.join(rates, ["column", "value", "day"])
                .groupBy("UID", "column", "rate").agg(F.sum("n").alias("n")))
    top = F.max("n").over(Window.partitionBy("UID", "column"))
    return (per_rate.withColumn("_top", top)
            .groupBy("UID", "column")
            .agg(F.max("rate").alias("max"), F.min("rate").alias("min"),
                 (F.sum(F.col("n") * F.col("rate")) / F.sum("n")).alias("mean"),
                 F.avg(F.when(F.col("n") == F.col("_top"), F.col("rate"))).alias("mode")))


HISTORICAL_RATE_STATS_SQL = f"""
WITH r AS ({HISTORICAL_TXN_RATE_SQL}),
ev AS (SELECT UID, "column", value, day FROM {Q.unpivot(
    "(SELECT UID, day, " + ", ".join(SHARED_COLUMNS) + " FROM op_train "
    "UNION ALL SELECT UID, day, " + ", ".join(SHARED_COLUMNS) + " FROM txn_train)",
    ["UID", "day"], SHARED_COLUMNS)}
    WHERE value IS NOT NULL AND day IS NOT NULL AND UID IN (SELECT UID FROM tag_train)),
x AS (SELECT ev.UID, ev."column", r.rate FROM ev JOIN r USING ("column", value, day)),
c AS (SELECT UID, "column", rate, count(*) AS n FROM x GROUP BY ALL),
m AS (SELECT UID, "column", max(n) AS top FROM c GROUP BY ALL)
SELECT UID, "column", max(rate) AS max, min(rate) AS min, sum(n * rate) / sum(n) AS mean,
       avg(rate) FILTER (WHERE n = top) AS mode
FROM c JOIN m USING (UID, "column") GROUP BY UID, "column"
"""
