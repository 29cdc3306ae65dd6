"""Context jobs against a per-event SQL formulation of the same statistics."""

import pytest

from riskweave.plans import context
from tests.conftest import check_against_sql

CASES = [
    ("entity_context_op", ["UID", "key", "column"]),
    ("entity_context_txn", ["UID", "key", "column"]),
    ("entity_sharing_op", ["UID", "key"]),
    ("entity_sharing_txn", ["UID", "key"]),
    ("time_context", ["UID", "log", "key", "column"]),
    ("session_context", ["UID", "log", "key"]),
    ("entity_time_context", ["UID", "key", "measure"]),
    ("numeric_context", ["UID", "key", "measure"]),
    ("context_dispersion", ["UID", "key", "measure"]),
    ("null_context", ["UID", "log", "key", "column"]),
    ("context_load_ratio", ["UID", "key"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, name, keys):
    check_against_sql(spark, getattr(context, name), getattr(context, name.upper() + "_SQL"),
                      "odd", keys)


def test_salted_join_matches_plain_join(spark):
    from pyspark.sql import functions as F

    from riskweave.operators.context import key_context
    from riskweave.operators.events import events
    from riskweave.sources.tables import Tables
    from tests.conftest import assert_frames_match, data_dir

    op = events(Tables(spark, data_dir("sf0.01")).op_train)
    pairs = [("success", "mode"), ("ip1", "mac1"), ("os", "UID")]
    for outer in ("mean", "std"):
        plain = key_context(op, pairs, ["count", "nd"], outer=outer).toPandas()
        # Every key value with more than one user is salted here.
        salted = key_context(op, pairs, ["count", "nd"], outer=outer, hot_users=1)
        assert salted.filter(F.col("UID").isNull()).count() == 0
        assert_frames_match(salted.toPandas(), plain, ["UID", "key", "column"])


def test_numeric_statistics_of_a_small_log(spark):
    # Made-up balances: merchant m has 1, 1, 4 and a missing one, merchant n only a missing one.
    from riskweave.operators.context import inner_stats
    rows = spark.createDataFrame([(1, "m", 1.0), (2, "m", 1.0), (3, "m", 4.0), (3, "m", None), (4, "n", None)],
                                 "UID bigint, merchant string, bal double")
    got = inner_stats(rows, [("merchant", "bal")], "double", ["count", "nd", "nulls", "std", "max", "min", "sum", "mean"])
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()
    found = {r.kv: tuple(r)[3:] for r in got.collect()}
    assert found == {"m": (3.0, 2.0, 1.0, 3 ** 0.5, 4.0, 1.0, 6.0, 2.0), "n": (0.0, 0.0, 1.0, None, None, None, 0.0, None)}


def test_repeated_values_of_a_user_leave_a_task_once(spark):
    from riskweave.operators.context import by_user
    # Made-up log: 40 users with one device and one address each, their 50 events scattered over 8 partitions.
    rows = spark.range(2000).selectExpr("id % 40 AS UID", "concat('ip', id % 40) AS ip1", "concat('mac', id % 40) AS mac1")
    clustered = by_user(rows.repartition(8), [("ip1", "mac1")])
    tasks = clustered.selectExpr("UID", "spark_partition_id() AS task").distinct().count()
    assert tasks == 40 and clustered.count() == 2000


def test_context_counts_events_clustered_by_user(spark):
    from riskweave.operators.context import key_context
    rows = spark.createDataFrame([(1, "a", "m"), (2, "a", "n"), (2, "a", "n")], "UID bigint, ip1 string, mac1 string")
    out = key_context(rows, [("ip1", "mac1")], ["count", "nd"])
    assert "REBALANCE_PARTITIONS_BY_COL" in out._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in out.collect()} == {(1, "ip1", "mac1", 3.0, 2.0), (2, "ip1", "mac1", 3.0, 2.0)}


def test_names_of_keys_and_columns_are_not_sent(spark):
    from riskweave.operators.context import key_context
    # Made-up log: an address with two devices, one of them used twice.
    rows = spark.createDataFrame([(1, "a", "m"), (2, "a", "n"), (2, "a", "n")], "UID bigint, ip1 string, mac1 string")
    out = key_context(rows, [("ip1", "mac1"), ("mac1", "ip1")], ["count", "nd"])
    assert {tuple(r) for r in out.collect()} == {(1, "ip1", "mac1", 3.0, 2.0), (2, "ip1", "mac1", 3.0, 2.0),
                                                 (1, "mac1", "ip1", 1.0, 1.0), (2, "mac1", "ip1", 2.0, 1.0)}
    assert "struct(key, 0, kv, ip1#" in out._jdf.queryExecution().optimizedPlan().toString()


def test_statistics_that_follow_from_others_are_not_sent(spark):
    from riskweave.operators.context import inner_stats
    rows = spark.createDataFrame([(1, "m", 1.0), (2, "m", 4.0)], "UID bigint, merchant string, bal double")
    got = inner_stats(rows, [("merchant", "bal")], "double", ["count", "nd", "sum", "mean"])
    assert "avg(" not in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.collect()] == [("merchant", "m", "bal", 2.0, 2.0, 5.0, 2.5)]


def test_hex_identifiers_are_sent_as_bytes_and_stay_distinct(spark):
    from riskweave.operators.context import key_context, shortened
    # Made-up identifiers: hex digits, the same in capitals, the text that their bytes spell, an odd number of digits, others.
    texts = ["4142434445464748", "6a6b", "6A6B", "jk", "ABCDEFGH", "a6b", "0a6b", "", "a6b\n", "é", "ff", None]
    rows = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "UID bigint, ip1 string, mac1 string")
    sent = [r.b for r in shortened(rows, {"ip1"}).selectExpr("UID", "cast(ip1 AS binary) AS b").orderBy("UID").collect()]
    assert len(set(map(str, sent))) == len(texts) and len(sent[0]) == 9 and sent[2] == b"6A6B" and sent[-1] is None
    found = {(r.UID, r.key): (r.count_mean, r.nd_mean) for r in
             key_context(rows, [("mac1", "ip1"), ("ip1", "mac1")], ["count", "nd"]).collect()}
    known = len(texts) - 1
    assert found == {(i, "mac1"): (known, known) for i in range(len(texts))} | {(i, "ip1"): (1, 1) for i in range(known)}
