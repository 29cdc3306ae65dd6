"""Rule-mining, blacklist and history jobs against their reference SQL."""

import pytest

from riskweave.plans import history, rules
from tests.conftest import check_against_sql

CASES = [
    (rules, "value_risk_txn", ["column", "value"]),
    (rules, "value_risk_op", ["column", "value"]),
    (rules, "risky_values", ["column", "value"]),
    (rules, "user_risk_flags", ["split", "UID", "column", "value"]),
    (rules, "merchant_risk_ranking", ["merchant"]),
    (rules, "merchant_blacklist", ["merchant"]),
    (rules, "blacklist_override", ["UID"]),
    (rules, "manual_blocklist_override", ["UID"]),
    (rules, "blocklist_hit_users", ["UID", "merchant"]),
    (history, "historical_txn_rate", ["column", "value", "day"]),
    (history, "historical_rate_stats", ["UID", "column"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,keys", CASES)
def test_matches_sql(spark, module, name, keys, scale):
    check_against_sql(spark, getattr(module, name), getattr(module, name.upper() + "_SQL"),
                      scale, keys)


def test_blacklist_override_writes_versions_and_score_file(spark, tmp_path):
    from tests.conftest import data_dir
    from riskweave.sources import sinks
    table, scores = str(tmp_path / "table"), str(tmp_path / "scores")
    out = rules.blacklist_override(spark, data_dir("sf0.01"), table=table, score_file=scores)
    assert sinks.complete_versions(spark, table) == [1, 2]
    written = sinks.read_scores(spark, scores)
    assert written.count() == out.count() == out.select("UID").distinct().count()
    version = tmp_path / "scores" / "v=000001"
    with open(next(p for p in version.iterdir() if p.name.endswith(".csv"))) as f:
        assert f.readline().strip() == "UID,Tag"


def test_rerun_replaces_earlier_scores(spark, tmp_path):
    from riskweave.sources import sinks
    # Made-up scores: user 3 joins, user 1 leaves and user 2 is no longer listed.
    schema, table = "UID bigint, Tag double", str(tmp_path / "table")
    listed = lambda *uids: spark.createDataFrame([(u,) for u in uids], "UID bigint")
    rules.override_job(spark, spark.createDataFrame([(1, 0.1), (2, 0.2)], schema), listed(2), table)
    again = rules.override_job(spark, spark.createDataFrame([(2, 0.3), (3, 0.4)], schema), listed(3), table)
    assert sorted(map(tuple, again.collect())) == [(2, 0.3), (3, 1.0)]
    # The table keeps the users that this run has no score for.
    assert sorted(map(tuple, sinks.current_scores(spark, table).collect())) == [(1, 0.1), (2, 0.3), (3, 1.0)]


def test_text_forms(spark):
    from pyspark.sql import functions as F
    from riskweave.functions.text import amount_text, version_part
    amounts = spark.createDataFrame([(x,) for x in (100.0, 12.5, 1e7, 123456789.25, 0.0005, 0.0, 1.5e21, -2e-7)], "a double")
    assert [r.t for r in amounts.select(amount_text(F.col("a")).alias("t")).collect()] == [
        "100.0", "12.5", "10000000.0", "123456789.25", "0.0005", "0.0", "1500000000000000000000.0", "-0.0000002"]
    versions = spark.createDataFrame([("\t7.0.5",), (" 8 .1",), ("beta",)], "v string")
    assert [r.n for r in versions.select(version_part(F.col("v")).alias("n")).collect()] == [7, 8, None]
