"""Streaming jobs: input arrives in file order over several files and a restart in between;
the final result equals the batch answer in SQL."""

import os

import pyarrow.parquet as pq
import pytest

from riskweave.plans import logs, rules
from riskweave.streaming import jobs
from tests.conftest import assert_frames_match, data_dir, duck

PIECES = 4


def _feed(src: str, dest: str, pieces: range) -> None:
    """Copy a stored table into ``dest`` as numbered files, in stored row order."""
    table = pq.read_table(src)
    size = -(-table.num_rows // PIECES)
    os.makedirs(dest, exist_ok=True)
    for i in pieces:
        pq.write_table(table.slice(i * size, size), os.path.join(dest, f"part-{i:03d}.parquet"))


def _run_twice(tmp_path, tables, start, between=None):
    """Feed half the files, run to the end of input, feed the rest, run again."""
    folder = data_dir("odd")
    dirs = {t: str(tmp_path / t) for t in tables}
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for half in (range(0, PIECES // 2), range(PIECES // 2, PIECES)):
        for t in tables:
            _feed(os.path.join(folder, f"{t}.parquet"), dirs[t], half)
        start(dirs, sink, checkpoint).awaitTermination()
        if between is not None and half.start == 0:
            between(sink)
    return folder, sink


def test_sessions(spark, tmp_path):
    folder, sink = _run_twice(tmp_path, ["op_train", "txn_train"], lambda d, s, c: jobs.start_sessions(
        spark, d["op_train"], d["txn_train"], s, c, files_per_trigger=1))
    got = jobs.read_sessions(spark, sink).toPandas()
    want = duck(folder).execute(
        f"SELECT UID, period, start_minute, end_minute, op_events, txn_events FROM ({logs.SESSION_TABLE_SQL})").df()
    assert_frames_match(got, want, ["UID", "period"])


def test_sessions_after_compaction(spark, tmp_path):
    folder, sink = _run_twice(
        tmp_path, ["op_train", "txn_train"],
        lambda d, s, c: jobs.start_sessions(spark, d["op_train"], d["txn_train"], s, c, files_per_trigger=1),
        between=lambda s: jobs.compact_update_log(spark, s, "sessions"))
    assert os.listdir(os.path.join(sink, jobs.COMPACTED))
    got = jobs.read_sessions(spark, sink).toPandas()
    want = duck(folder).execute(
        f"SELECT UID, period, start_minute, end_minute, op_events, txn_events FROM ({logs.SESSION_TABLE_SQL})").df()
    assert_frames_match(got, want, ["UID", "period"])


def test_user_day_activity(spark, tmp_path):
    folder, sink = _run_twice(tmp_path, ["op_train", "txn_train"], lambda d, s, c: jobs.start_user_day_activity(
        spark, d["op_train"], d["txn_train"], s, c, files_per_trigger=1))
    got = jobs.read_user_day_activity(spark, sink).toPandas()
    want = duck(folder).execute("""
        SELECT UID, day, count(*) FILTER (WHERE t = 0) AS op_events, count(*) FILTER (WHERE t = 1) AS txn_events,
               coalesce(sum(a), 0.0) AS amount
        FROM (SELECT UID, day, 0 AS t, NULL::DOUBLE AS a FROM op_train
              UNION ALL SELECT UID, day, 1, trans_amt FROM txn_train)
        WHERE UID IS NOT NULL AND day IS NOT NULL GROUP BY UID, day""").df()
    assert_frames_match(got, want, ["UID", "day"])


def test_ip_crowding(spark, tmp_path):
    folder, sink = _run_twice(tmp_path, ["op_train"], lambda d, s, c: jobs.start_ip_crowding(
        spark, d["op_train"], s, c, files_per_trigger=1))
    got = jobs.read_ip_crowding(spark, sink).toPandas()
    want = duck(folder).execute("""
        SELECT ip1, count(*) AS events, count(DISTINCT UID) AS users, min(day) AS first_day,
               max(day) AS last_day
        FROM op_train WHERE ip1 IS NOT NULL AND UID IS NOT NULL GROUP BY ip1""").df()
    assert_frames_match(got, want, ["ip1"])


def test_blocklist_alerts(spark, tmp_path):
    folder = data_dir("odd")
    blocklist = spark.read.parquet(os.path.join(folder, "merchant_blocklist.parquet"))
    folder, sink = _run_twice(tmp_path, ["txn_score"], lambda d, s, c: jobs.start_blocklist_alerts(
        spark, d["txn_score"], blocklist, s, c, files_per_trigger=1))
    got = jobs.read_blocklist_alerts(spark, sink).toPandas()
    want = duck(folder).execute(
        "SELECT UID, day, time, merchant, trans_amt FROM txn_score "
        f"WHERE lower(trim(merchant)) IN {rules._BLOCKED}").df()
    assert len(want) > 0
    assert_frames_match(got, want)


@pytest.mark.parametrize("name", ["stream_sessions", "stream_ip_crowding",
                                  "stream_user_day_activity", "stream_blocklist_alerts"])
def test_jobs_over_stored_tables_run(spark, name):
    out = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert out.count() > 0
