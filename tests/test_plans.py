"""Plan checks: no Python evaluation in batch jobs, filters and columns reach the scan,
feature names are unique per user."""

import math

import pytest
from pyspark.sql import functions as F

from riskweave.plans import context, features, history, logs, profile, rules, sketches
from tests.conftest import data_dir

JOBS = [logs.crowded_ip_burst_users, logs.sessionize_events, profile.user_column_profile,
        profile.session_diversity, profile.daily_null_stats, context.entity_context_op,
        context.numeric_context, context.null_context, history.historical_rate_stats,
        rules.value_risk_txn, rules.merchant_risk_ranking, sketches.approx_value_users]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(profile.user_amount_stats(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "txn_train" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "merchant" not in schema and "trans_amt" in schema
        assert "IsNotNull(UID)" in line and "IsNotNull(day)" in line


def test_feature_names_unique_per_user(spark):
    table = features.profile_feature_table(spark, data_dir("sf0.001"))
    dupes = table.groupBy("split", "UID", "feature").count().filter(F.col("count") > 1).count()
    assert dupes == 0
    assert table.filter(F.isnan("value") | F.col("value").isNull()).count() == 0


def test_populations_planned_together_keep_their_own_context(spark, monkeypatch):
    blocks = {name: features.CONTEXT_BLOCKS[name] for name in ("counts", "sharing_op", "session", "nullctx", "load")}
    monkeypatch.setitem(features.FAMILIES, "context", blocks)
    folder = data_dir("odd")
    got = {(r.split, r.UID, r.feature): r.value for r in features.context_feature_table(spark, folder).collect()}
    want = {(split, r.UID, r.feature): r.value for split in ("train", "score")
            for r in features.family_features(spark, folder, "context", split).collect()}
    assert len({split for split, _, _ in want}) == 2
    assert got.keys() == want.keys() and all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in want.items())
