"""Approximate jobs against exact answers computed in SQL, within their stated bounds."""

import numpy as np

from riskweave.plans import sketches
from tests.conftest import data_dir, duck


def _rel(a, b):
    return np.abs(a - b) / np.maximum(b, 1)


def test_value_users_bounds(spark):
    folder = data_dir("sf0.01")
    got = sketches.approx_value_users(spark, folder).toPandas()
    cols = ["channel", "amt_src1", "amt_src2", "merchant", "code1", "code2", "trans_type1",
            "trans_type2", "acc_id1", "acc_id2", "acc_id3", "market_code", "market_type",
            "device1", "device2", "device_code1", "device_code2", "device_code3", "geo_code",
            "ip1", "ip1_sub", "mac1"]
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, UID FROM txn_train "
        f"WHERE {c} IS NOT NULL AND UID IS NOT NULL" for c in cols)
    want = duck(folder).execute(f"""
        SELECT "column", value, count(DISTINCT UID) AS users,
               count(DISTINCT UID) FILTER (WHERE UID IN (SELECT UID FROM tag_train WHERE Tag = 1))
               AS positive_users
        FROM ({parts}) GROUP BY ALL""").df()
    m = want.merge(got, on=["column", "value"], suffixes=("", "_got"), how="outer")
    assert len(m) == len(want) == len(got)
    for c in ("users", "positive_users"):
        small = m[c] < 100
        assert (m.loc[small, c] == m.loc[small, c + "_got"]).all()
        assert (_rel(m[c + "_got"], m[c]) <= 0.05).mean() >= 0.95


def test_entity_sharing_close_to_exact(spark):
    from riskweave.plans import context
    folder = data_dir("sf0.01")
    got = sketches.approx_entity_sharing(spark, folder).toPandas()
    exact = context.entity_sharing_op(spark, folder).toPandas()
    m = exact.merge(got, on=["UID", "key"], suffixes=("", "_got"))
    assert len(m) == len(exact) == len(got)
    assert np.allclose(m["events_mean"], m["events_mean_got"])
    assert (_rel(m["users_mean_got"], m["users_mean"]) <= 0.05).all()


def test_amount_quantiles_are_real_amounts_near_rank(spark):
    folder = data_dir("sf0.01")
    got = sketches.approx_amount_quantiles(spark, folder).toPandas().set_index("UID")
    amounts = duck(folder).execute(
        "SELECT UID, trans_amt FROM txn_train WHERE trans_amt IS NOT NULL "
        "AND UID IN (SELECT UID FROM tag_train)").df()
    groups = amounts.groupby("UID")["trans_amt"]
    assert set(got.index) == set(groups.groups)
    for uid, vals in groups:
        s = np.sort(vals.to_numpy())
        n = len(s)
        assert got.at[uid, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got.at[uid, col]
            assert v in s
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right") - 1
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + 1 + tol


def test_daily_merchant_diversity_exact_when_small(spark):
    folder = data_dir("sf0.01")
    got = sketches.approx_daily_merchant_diversity(spark, folder).toPandas()
    want = duck(folder).execute(
        "SELECT UID, day, count(*) AS payments, count(DISTINCT merchant) AS merchants FROM txn_train "
        "WHERE day IS NOT NULL AND UID IN (SELECT UID FROM tag_train) GROUP BY ALL").df()
    m = want.merge(got, on=["UID", "day"], suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    assert (m["payments"] == m["payments_got"]).all()
    small = m["merchants"] < 100
    assert (m.loc[small, "merchants"] == m.loc[small, "merchants_got"]).all()
