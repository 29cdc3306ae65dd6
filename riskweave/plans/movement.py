"""How users move: distances between successive events, and changes of network and place.

An account that is used from many places at once, or that changes its address
all the time, is often shared or driven by a script. Events of one second that
agree in the value looked at are counted once and weighted, so what a task has
to sort does not grow with a scripted account's speed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.clock import clock_time, minute_index
from riskweave.operators.events import events, spine, unify_logs
from riskweave.operators.sessions import minute_sessions
from riskweave.operators.succession import with_previous
from riskweave.plans import sql_fragments as Q
from riskweave.sources.tables import Tables

EARTH_KM = 6371
#: The digits of geohashes, in order of value.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
#: A valid geohash of four characters.
GEOHASH = r"(?i)\A[0-9b-hjkmnp-z]{4}\z"


def _clocked(t: Tables, columns: list[str]) -> DataFrame:
    """Events of both logs with a valid time, their second of the day and their minute index."""
    return (events(unify_logs(t.op_train, t.txn_train, columns)).withColumn("_clock", clock_time(F.col("time")))
            .where("_clock is not null")
            .withColumns({"second": F.hour("_clock") * 3600 + F.minute("_clock") * 60 + F.second("_clock"),
                          "minute_index": minute_index(F.col("day"), F.hour("_clock"), F.minute("_clock"))})
            .drop("_clock", "time"))


def cell_centre(geohash: Column) -> tuple[Column, Column]:
    """Latitude and longitude in degrees of the centre of a lower-case four-character geohash."""
    number = reduce(lambda n, i: n * 32 + F.instr(F.lit(GEOHASH_DIGITS), F.substring(geohash, i, 1)) - 1, range(1, 5), F.lit(0))

    def every_second_bit(first: int) -> Column:
        bits = (F.shiftleft(F.shiftright(number, 2 * i + first).bitwiseAND(1), i) for i in range(10))
        return reduce(Column.__add__, bits)

    return (every_second_bit(0) + 0.5) * 180 / 1024 - 90, (every_second_bit(1) + 0.5) * 360 / 1024 - 180


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two ``struct<lat,lon>`` in degrees."""
    lat, lon = F.radians(b["lat"] - a["lat"]), F.radians(b["lon"] - a["lon"])
    h = (F.pow(F.sin(lat / 2), 2)
         + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * F.pow(F.sin(lon / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def location_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user with two or more placed events: statistics of the distances between successive ones."""
    t = Tables(spark, data_dir)
    stays = (_clocked(t, ["geo_code"]).where(F.col("geo_code").rlike(GEOHASH))
             .groupBy("UID", "day", "second", F.lower("geo_code").alias("cell")).agg(F.count("*").alias("n")))
    lat, lon = cell_centre(F.col("cell"))
    placed = stays.withColumns({"lat": lat, "lon": lon})
    km = great_circle_km(F.col("previous"), F.struct("lat", "lon"))
    # ``n`` events of one second and cell are one leg from the event before, and n - 1 legs of 0 km.
    sums = (with_previous(placed, ["UID"], ["second", "cell"], ["lat", "lon"]).withColumn("km", km)
            .groupBy("UID").agg(F.count("km").alias("far"), F.sum(F.col("n") - 1).alias("still"), F.max("km").alias("top"),
                                F.min("km").alias("low"), F.avg("km").alias("mean"), F.var_pop("km").alias("var")))
    far, still, legs = F.coalesce("far", F.lit(0)), F.col("still"), F.col("far") + F.col("still")
    mean, var = F.coalesce("mean", F.lit(0.0)), F.coalesce("var", F.lit(0.0))
    return (sums.where(legs > 0).join(spine(t.tag_train), "UID", "left_semi")
            .select("UID", legs.alias("legs"), F.coalesce("top", F.lit(0.0)).alias("km_max"),
                    F.when(still > 0, 0.0).otherwise(F.col("low")).alias("km_min"), (mean * far / legs).alias("km_mean"),
                    F.when(legs > 1, (var * far + mean * mean * far * still / legs) / (legs - 1)).alias("km_var")))


PLACES = ["ip1", "ip1_sub", "geo_code"]


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user and attribute: how often it changes within a day and within a session.

    ``geo1`` to ``geo4`` are the single characters of ``geo_code``, coarse to fine.
    """
    t = Tables(spark, data_dir)
    clocked = _clocked(t, PLACES)
    return _changes(clocked).join(spine(t.tag_train), "UID", "left_semi")


def _changes(clocked: DataFrame) -> DataFrame:
    """Changes of every user's places per day and session; an event travels as one row, not one for each attribute."""
    values = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in PLACES]
    values += [F.struct(F.lit(f"geo{i}").alias("attribute"), F.nullif(F.substring("geo_code", i, 1), F.lit("")).alias("value"))
               for i in range(1, 5)]
    periods = minute_sessions(clocked).select("UID", "minute_index", "period")
    placed = (clocked.select("UID", "day", "second", "minute_index", *PLACES).join(periods, ["UID", "minute_index"])
              .select("UID", "day", "second", "period", *PLACES))
    # All that is done within a day needs no other shuffle than this one.
    seen = (placed.distinct().repartition("UID", "day")
            .select("UID", "day", "second", "period", F.inline(F.array(*values))).where("value is not null").distinct())
    before = F.lag(F.struct("period", "value")).over(Window.partitionBy("UID", "day", "attribute").orderBy("second", "value"))
    changed = F.col("before.value") != F.col("value")
    moment = F.struct("second", "value")
    parts = (seen.withColumn("before", before).groupBy("UID", "day", "attribute", "period")
             .agg(F.count_if(changed).alias("in_day"), F.count_if(changed & (F.col("before.period") == F.col("period"))).alias("n"),
                  F.min(moment)["value"].alias("first"), F.max(moment)["value"].alias("last")))
    # A session that goes on after midnight has a part on each day.
    last = F.lag(F.struct("period", "last")).over(Window.partitionBy("UID", "attribute").orderBy("day", "period"))
    crossed = (F.col("before.period") == F.col("period")) & (F.col("before.last") != F.col("first"))
    sessions = parts.withColumn("before", last).withColumn("n", F.col("n") + F.when(crossed, 1).otherwise(0))

    def changes(unit: str, rows: DataFrame, column: str, n: str) -> DataFrame:
        return (rows.groupBy("UID", "attribute", column).agg(F.sum(n).alias("n"))
                .groupBy("UID", F.lit(unit).alias("unit"), "attribute")
                .agg(F.max("n").alias("max"), F.min("n").alias("min"), F.avg("n").alias("mean"), F.median("n").alias("median")))

    return changes("day", parts, "day", "in_day").union(changes("session", sessions, "period", "n"))


_CLOCKED_SQL = f"""
(SELECT *, hour * 3600 + minute * 60 + CAST(split_part({Q.TRIMMED}, ':', 3) AS INTEGER) AS second
 FROM {Q.unified(PLACES)} WHERE minute_index IS NOT NULL AND UID IN (SELECT UID FROM tag_train))"""


def _coordinate_sql(first: int, span: int) -> str:
    digits = [f"(instr('{GEOHASH_DIGITS}', substr(cell, {i}, 1)) - 1)" for i in range(1, 5)]
    number = f"({digits[0]} * 32768 + {digits[1]} * 1024 + {digits[2]} * 32 + {digits[3]})"
    bits = " + ".join(f"(({number} >> {2 * i + first}) & 1) * {2 ** i}" for i in range(10))
    return f"radians(({bits} + 0.5) * {span} / 1024.0 - {span // 2})"


LOCATION_TRAVEL_SQL = f"""
WITH e AS (SELECT UID, day, second, lower(geo_code) AS cell FROM {_CLOCKED_SQL}
           WHERE regexp_full_match(geo_code, '[0-9b-hjkmnp-zB-HJKMNP-Z]{{4}}')),
p AS (SELECT *, {_coordinate_sql(0, 180)} AS lat, {_coordinate_sql(1, 360)} AS lon FROM e),
q AS (SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM p
      WINDOW w AS (PARTITION BY UID ORDER BY day, second, cell)),
d AS (SELECT UID, 2 * {EARTH_KM} * asin(sqrt(pow(sin((lat - lat0) / 2), 2)
                  + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2))) AS km FROM q WHERE lat0 IS NOT NULL)
SELECT UID, count(*) AS legs, max(km) AS km_max, min(km) AS km_min, avg(km) AS km_mean, var_samp(km) AS km_var
FROM d GROUP BY UID
"""

ATTRIBUTE_CHANGES_SQL = f"""
WITH e AS (SELECT c.*, m.period, nullif(substr(geo_code, 1, 1), '') AS geo1, nullif(substr(geo_code, 2, 1), '') AS geo2,
                  nullif(substr(geo_code, 3, 1), '') AS geo3, nullif(substr(geo_code, 4, 1), '') AS geo4
           FROM {_CLOCKED_SQL} c JOIN {Q.MINUTE_SESSIONS} m USING (UID, minute_index)),
v AS (SELECT UID, day, second, period, "column" AS attribute, value FROM {Q.unpivot(
    'e', ['UID', 'day', 'second', 'period'], [*PLACES, 'geo1', 'geo2', 'geo3', 'geo4'])} WHERE value IS NOT NULL),
u AS (SELECT *, 'day' AS unit, day AS part FROM v UNION ALL SELECT *, 'session' AS unit, period AS part FROM v),
c AS (SELECT *, coalesce(value <> lag(value) OVER (PARTITION BY UID, unit, attribute, part ORDER BY day, second, value),
                         false) AS changed FROM u),
n AS (SELECT UID, unit, attribute, part, count(*) FILTER (WHERE changed) AS n FROM c GROUP BY ALL)
SELECT UID, unit, attribute, max(n) AS max, min(n) AS min, avg(n) AS mean, median(n) AS median
FROM n GROUP BY UID, unit, attribute
"""
