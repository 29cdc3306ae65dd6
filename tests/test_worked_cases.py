"""Small worked cases with expected values fixed in advance, including odd rows.

The event log below is made up for the test: user 1 is an abuser with events
across midnight, user 2 has only an operation, user 3 only payments and user
4 nothing.
"""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskweave.functions.clock import with_time_fields
from riskweave.functions.stats import STAT8, stats
from riskweave.functions.text import device_brand, version_part
from riskweave.plans import context, history, logs, profile, rules
from riskweave.sources.schemas import OPERATIONS, TRANSACTIONS

OPS = [  # UID, day, time, ip1, mac1
    (1, 1, "06:50:00", "a", "m1"),
    (1, 1, "07:00:59", "a", None),
    (1, 1, "07:21:00", "b", "m1"),
    (1, 1, "23:55:00", None, None),
    (2, 1, "12:00:00", "a", "m2"),
]
TXNS = [  # UID, day, time, ip1, mac1, merchant
    (1, 1, "07:10:00", "a", "m1", "x"),
    (1, 2, "00:05:00", "a", None, "x"),
    (3, 2, "13:00:00", "c", "m3", "x"),
    (3, 2, "13:00:30", None, "m3", "y"),
]
TAGS = [(1, 1), (2, 0), (3, 0), (4, 0)]


def _arrow_type(spark_type):
    return {"LongType": pa.int64(), "IntegerType": pa.int32(), "DoubleType": pa.float64()}.get(
        type(spark_type).__name__, pa.string())


def _write(folder, name, schema, rows):
    columns = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    table = pa.table({f.name: pa.array(columns[f.name], _arrow_type(f.dataType)) for f in schema.fields})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    ops = [dict(UID=u, day=d, time=t, ip1=ip, mac1=mac, mode="m", os="o") for u, d, t, ip, mac in OPS]
    txns = [dict(UID=u, day=d, time=t, ip1=ip, mac1=mac, merchant=m, channel="c", amt_src1="s",
                 trans_type1="t", ip1_sub="n", trans_amt=10.0, bal=5.0)
            for u, d, t, ip, mac, m in TXNS]
    _write(folder, "op_train", OPERATIONS, ops)
    _write(folder, "txn_train", TRANSACTIONS, txns)
    tag_schema = pa.schema([("UID", pa.int64()), ("Tag", pa.int32())])
    pq.write_table(pa.table({"UID": [u for u, _ in TAGS], "Tag": [t for _, t in TAGS]},
                            schema=tag_schema), os.path.join(folder, "tag_train.parquet"))
    return folder


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_sessions(spark, worked):
    got = _rows(logs.sessionize_events(spark, worked), "UID", "time")
    order = [(1, "06:50:00"), (1, "07:00:59"), (1, "07:10:00"), (1, "07:21:00"), (1, "23:55:00"),
             (1, "00:05:00"), (2, "12:00:00"), (3, "13:00:00"), (3, "13:00:30")]
    assert [got[k]["period"] for k in order] == [1, 1, 1, 2, 3, 3, 1, 1, 1]


def test_ratio_and_hour_span(spark, worked):
    ratio = _rows(logs.user_txn_op_ratio(spark, worked), "UID")
    assert ratio[(1,)]["ratio"] == 0.5 and all(ratio[(u,)]["ratio"] is None for u in (2, 3, 4))
    span = _rows(profile.daily_hour_span(spark, worked).filter(F.col("log") == "op"), "UID")
    assert span[(1,)]["span"] == 17 and span[(2,)]["span"] == 0


def test_session_sizes_ratio_and_diversity(spark, worked):
    sizes = _rows(profile.session_sizes(spark, worked), "UID", "kind")
    assert sizes[(1, "op")]["mean"] == pytest.approx(4 / 3)
    assert sizes[(1, "txn")]["min"] == 1
    ratio = _rows(profile.session_txn_ratio(spark, worked), "UID")[(1,)]
    assert (ratio["max"], ratio["min"], ratio["mean"], ratio["median"]) == (1, 0.5, 0.75, 0.75)
    div = _rows(profile.session_diversity(spark, worked), "UID", "column")[(1, "mac1")]
    assert (div["max"], div["min"], div["median"]) == (1, 0, 1)
    assert div["mean"] == pytest.approx(2 / 3)


def test_entity_sharing_by_ip(spark, worked):
    got = _rows(context.entity_sharing_op(spark, worked).filter(F.col("key") == "ip1"), "UID")
    assert got[(1,)]["events_mean"] == pytest.approx(7 / 3)
    assert got[(1,)]["users_mean"] == pytest.approx(5 / 3)
    assert (got[(2,)]["events_mean"], got[(2,)]["users_mean"]) == (3, 2)


def test_historical_rate_on_ip(spark, worked):
    got = _rows(history.historical_txn_rate(spark, worked).filter(F.col("column") == "ip1"),
                "value", "day")
    assert {k: r["rate"] for k, r in got.items()} == {
        ("a", 1): 0.25, ("a", 2): 0.25, ("b", 1): 0.0, ("c", 2): 0.0}


def test_merchant_rates_by_user_and_by_event(spark, worked):
    risk = _rows(rules.value_risk_txn(spark, worked).filter(F.col("column") == "merchant"), "value")
    assert risk[("x",)]["rate"] == 0.5 and risk[("y",)]["rate"] is None
    ranked = _rows(rules.merchant_risk_ranking(spark, worked), "merchant")
    assert ranked[("x",)]["rate"] == pytest.approx(2 / 3) and ranked[("y",)]["rate"] == 0
    assert ranked[("x",)]["rank"] == 1


@pytest.mark.parametrize("values,median,std,skew", [
    ([1, 2, 4, 10], 3, 4.031129, 1.469335),
    ([5, 5, 5], 5, 0, 0),
    ([1, 2], 1.5, 0.707107, None),
    ([1], 1, None, None),
])
def test_statistics(spark, values, median, std, skew):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(*stats(F.col("x"), STAT8)).collect()[0]
    assert got["median"] == median
    for name, want in (("std", std), ("skew", skew)):
        assert (got[name] is None) if want is None else math.isclose(got[name], want, abs_tol=1e-6)


def test_scalars(spark):
    models = ["IPHONE7,2", "OPPO R9", "VIVOX9", "GN5001", "MIX 2", "XIAOMI", "M", "MX6", "M5_NOTE",
              "MHA-AL00", "iphone 6", None]
    want = ["IPHONE", "OPPO", "VIVO", "GN", "MI", "MI", "MEIZU", "MEIZU", "MEIZU", "MHA", "iphone", "Nan"]
    df = spark.createDataFrame([(m,) for m in models], "m string")
    assert [r[0] for r in df.select(device_brand(F.col("m"))).collect()] == want
    versions = spark.createDataFrame([("7.0.5",), (None,), ("beta",)], "v string")
    assert [r[0] for r in versions.select(version_part(F.col("v"))).collect()] == [7, None, None]
    # Made-up clock texts, including malformed ones.
    times = spark.createDataFrame([(2, "07:05:00"), (1, " 6:00:00"), (1, "24:00:00"), (1, "07:05"),
                                   (1, "")], "day int, time string")
    got = [(r.hour_period_as, r.minute_index) for r in with_time_fields(times).collect()]
    assert got == [(6, 3305), (1, 1800), (None, None), (None, None), (None, None)]
