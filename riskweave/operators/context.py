"""Context features: statistics of the entities a user touches, taken over all users.

The pattern has three steps:

1. an *inner* statistic of a column per value of a *key* (an IP, a device, a
   merchant, a time slot), over every user's events of one log;
2. the statistic is put on every event with that key value;
3. an *outer* statistic (event-weighted mean, or sample std) over each user's
   events with a non-null key.

Plan shape, chosen for scale:

* All (key, column) pairs travel in one long table, so one shuffle serves
  every pair instead of one aggregate-and-join per feature.
* The inner step aggregates in two stages: first per (key, key value, column,
  value) with map-side combine, then per (key, key value, column). A hot key
  value (a carrier gateway IP, a success flag shared by everyone) is split by
  its values in the first stage and pre-reduced on every executor.
* Keys and columns travel as small numbers, not as names, and no statistic
  that follows from others is carried along.
* Where values are counted, identifiers in hex digits travel as the bytes that they stand for.
* Events are first clustered by user: one row per event travels, and far fewer
  of the many (key value, column, value) rows that it turns into.
* Users are reduced to (UID, key, key value, n) before the join, so the join
  and the outer step see one row per distinct entity a user touched, weighted
  by n, instead of one row per event.
* A key value shared by very many users (a gateway IP, a success flag) is
  salted in that join, so its users spread over many tasks.
* Inner standard deviations use Spark's own aggregate, which merges means and
  squared deviations; outer ones are two-pass. Neither suffers the cancellation
  of a sum-of-squares formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INNER_STATS = ["count", "nd", "nulls", "std", "max", "min", "sum", "mean"]


def key_value(key: str, apart: Column | None = None) -> Column:
    """The text of a key's value, led by what keeps populations ``apart`` if there are several."""
    text = F.col(key).cast("string")
    return (text if apart is None else F.concat(apart.cast("string"), F.lit(":"), text)).alias("kv")


def mark(name: str, names: list[str] | None) -> Column:
    """``name`` itself, or its place in ``names``, which is shorter to sort, compare and send."""
    return F.lit(name if names is None else names.index(name))


def long_pairs(rows: DataFrame, pairs: list[tuple[str, str]], value_type: str = "string",
               apart: Column | None = None, names: list[str] | None = None) -> DataFrame:
    """(UID, key, kv, column, value) for every row and (key, column) pair with a non-null key."""
    structs = [F.struct(mark(k, names).alias("key"), key_value(k, apart),
                        mark(c, names).alias("column"), F.col(c).cast(value_type).alias("value"))
               for k, c in pairs]
    return (rows.select("UID", F.inline(F.array(*structs)))
            .filter(F.col("kv").isNotNull()))


def shortened(rows: DataFrame, names: set[str]) -> DataFrame:
    """``rows`` with the texts of the columns ``names`` in a form as distinct, but shorter for hex digits.

    Lower-case hex digits become half as many bytes, after a byte that is part
    of no text. All other texts stay as they are.
    """
    def short(name: str) -> Column:
        text = F.col(name)
        return F.when(F.lower(F.hex(F.unhex(text))) == text,
                      F.unhex(F.concat(F.lit("ff"), text)).cast("string")).otherwise(text)

    return rows.withColumns({name: short(name) for name, kind in rows.dtypes if name in names and kind == "string"})


def by_user(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """The columns of ``pairs``, with a user's events side by side.

    Users keep their devices, networks and places, so most pairs of values
    repeat within one task and leave it once. The events of a very active user
    are split over several tasks.
    """
    columns = dict.fromkeys(c for pair in pairs for c in pair if c != "UID")
    return rows.select("UID", *columns).hint("rebalance", "UID")


def inner_stats(rows: DataFrame, pairs: list[tuple[str, str]], value_type: str = "string",
                stats: list[str] | None = None, apart: Column | None = None,
                names: list[str] | None = None) -> DataFrame:
    """Per (key, kv, column): the requested inner statistics of ``value``."""
    stats = stats or ["count", "nd"]
    cells = long_pairs(rows, pairs, value_type, apart, names)
    known = F.col("value").isNotNull()
    if set(stats) <= {"count", "nd", "nulls"}:
        counted = cells.groupBy("key", "kv", "column", "value").agg(F.count("*").alias("r"))
        aggs = {"count": F.sum(F.when(known, F.col("r")).otherwise(0)), "nd": F.count("value"),
                "nulls": F.sum(F.when(known, 0).otherwise(F.col("r")))}
    else:
        # With a distinct count among them, Spark itself first groups by value,
        # so the rows of a hot key value are spread over tasks here too.
        counted = cells
        aggs = {"count": F.count("value"), "nd": F.count_distinct("value"), "nulls": F.count_if(~known),
                "max": F.max("value"), "min": F.min("value"), "sum": F.coalesce(F.sum("value"), F.lit(0.0)),
                "mean": F.sum("value") / F.count("value"), "std": F.stddev_samp("value")}
    return counted.groupBy("key", "kv", "column").agg(*[aggs[s].cast("double").alias(s) for s in stats])


def user_keys(rows: DataFrame, keys: list[str], users: DataFrame | None = None,
              apart: Column | None = None, names: list[str] | None = None) -> DataFrame:
    """(UID, key, kv, n): how many of a user's events carry each key value."""
    structs = [F.struct(mark(k, names).alias("key"), key_value(k, apart)) for k in keys]
    out = (rows.select("UID", F.inline(F.array(*structs)))
           .filter(F.col("kv").isNotNull())
           .groupBy("UID", "key", "kv").agg(F.count("*").alias("n")))
    # Restrict to the spine after counting, so the join sees one row per
    # (user, entity) and never a heavy account's raw events.
    if users is not None:
        out = out.join(users.select("UID"), "UID", "left_semi")
    return out


# A key value carried by more users than this is split over SALTS join keys.
HOT_USERS = 100_000
SALTS = 32


def join_inner(weights: DataFrame, inner: DataFrame, hot_users: int = HOT_USERS,
               salts: int = SALTS) -> DataFrame:
    """Join user weights (UID, key, kv, n) to inner statistics on (key, kv), salting hot values.

    A gateway IP or a two-valued flag can be carried by most users; its
    weight rows are spread over ``salts`` join keys by a hash of UID and its
    few inner rows are copied to each. The list of hot values grows with the
    data, so how it is joined is left to the planner.
    """
    hot = (weights.groupBy("key", "kv").agg(F.count("*").alias("_users"))
           .filter(F.col("_users") > hot_users).select("key", "kv", F.lit(True).alias("_hot")))
    w = (weights.join(hot, ["key", "kv"], "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64("UID"), F.lit(salts)))
                     .otherwise(F.lit(0).cast("bigint")))
         .drop("_hot"))
    i = (inner.join(hot, ["key", "kv"], "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"),
                                                                         F.lit(salts - 1).cast("bigint")))
                                        .otherwise(F.array(F.lit(0).cast("bigint")))))
         .drop("_hot"))
    return w.join(i, ["key", "kv", "_salt"]).drop("_salt")


# Inner statistics that every key value has, and those that it has if a value is known.
ALWAYS, IF_KNOWN = {"count", "nd", "nulls", "sum"}, {"max", "min", "mean"}


def _events_with(stat: str, stats: list[str]) -> Column:
    """Sum of ``n`` where ``stat`` is known, written alike for statistics that are known together."""
    if stat in ALWAYS:
        return F.sum("n")
    like = next(s for s in stats if s == stat or {s, stat} <= IF_KNOWN)
    return F.sum(F.when(F.col(like).isNotNull(), F.col("n")))


def outer_mean(weights: DataFrame, inner: DataFrame, stats: list[str], suffix: str = "_mean",
               hot_users: int = HOT_USERS) -> DataFrame:
    """Event-weighted mean of each inner statistic per (UID, key, column); nulls skipped."""
    joined = join_inner(weights, inner, hot_users)
    return joined.groupBy("UID", "key", "column").agg(*[
        (F.sum(F.col("n") * F.col(s)) / _events_with(s, stats)).alias(s + suffix) for s in stats])


def outer_std(weights: DataFrame, inner: DataFrame, stats: list[str], suffix: str = "_std",
              hot_users: int = HOT_USERS) -> DataFrame:
    """Event-weighted sample std of each inner statistic per (UID, key, column).

    Each event counts once; null inner values are skipped; fewer than two
    events with a value give null.
    """
    joined = join_inner(weights, inner, hot_users)
    group = Window.partitionBy("UID", "key", "column")
    for s in stats:
        known = F.col(s).isNotNull()
        joined = joined.withColumn(
            f"_m_{s}", F.sum(F.when(known, F.col("n") * F.col(s))).over(group)
            / F.sum(F.when(known, F.col("n"))).over(group))
    aggs = []
    for s in stats:
        known = F.col(s).isNotNull()
        total = F.sum(F.when(known, F.col("n")))
        aggs.append(F.when(total > 1, F.sqrt(
            F.sum(F.col("n") * (F.col(s) - F.col(f"_m_{s}")) ** 2) / (total - 1))).alias(s + suffix))
    return joined.groupBy("UID", "key", "column").agg(*aggs)


def key_context(rows: DataFrame, pairs: list[tuple[str, str]], stats: list[str],
                users: DataFrame | None = None, value_type: str = "string",
                outer: str = "mean", hot_users: int = HOT_USERS, apart: Column | None = None) -> DataFrame:
    """The full pattern: inner statistics per key value, outer statistic per user.

    ``rows`` are the events of one log for all users (inner statistics are
    population-wide); ``users`` limits the output to a spine. With several
    populations in ``rows``, ``apart`` tells them apart, and each is its own context.
    Returns (UID, key, column, <stat>_<outer>...).
    """
    if value_type == "string":
        rows = by_user(shortened(rows, {name for pair in pairs for name in pair}), pairs)
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    inner = inner_stats(rows, pairs, value_type, stats, apart, names)
    keys = list(dict.fromkeys(k for k, _ in pairs))
    weights = user_keys(rows, keys, users, apart, names)
    combine = outer_mean if outer == "mean" else outer_std
    named = {c: F.element_at(F.array(*map(F.lit, names)), F.col(c) + 1) for c in ("key", "column")}
    return combine(weights, inner, stats, hot_users=hot_users).withColumns(named)
