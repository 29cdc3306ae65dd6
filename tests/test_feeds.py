"""Event feeds: replays are dropped within and across loads, real repeats stay."""

import pytest
from pyspark.sql import functions as F

from riskweave.plans import feeds
from riskweave.sources import sinks
from riskweave.sources.tables import Tables
from tests.conftest import assert_frames_match, check_against_sql, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    check_against_sql(spark, feeds.ingest_event_feeds,
                      f"SELECT log, event_id, deliveries, {', '.join(feeds.LOG_COLUMNS)} FROM ({feeds.INGEST_EVENT_FEEDS_SQL})",
                      scale, ["log", "event_id"])


def test_several_loads_end_in_the_same_table(spark, tmp_path):
    folder, store = data_dir("sf0.001"), str(tmp_path / "store")
    t = Tables(spark, folder)
    for n in range(3):
        # Deliveries are dealt out in turn, so replays reach across loads.
        own = [f.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(3))).where(F.col("part") == n).drop("part")
               for f in (t.op_feed, t.txn_feed)]
        feeds.load_feeds(*own, store, f"load-{n}")
    before = feeds.stored_events(spark, store).toPandas()
    # A load that is complete is not loaded again.
    feeds.load_feeds(t.op_feed, t.txn_feed, store, "load-2")
    assert sinks.complete_versions(spark, f"{store}/load-2") == [1]
    want = duck(folder).execute(feeds.INGEST_EVENT_FEEDS_SQL).df()
    assert_frames_match(before, want[before.columns], ["log", "event_id"])
    rejected = feeds.rejected_events(spark, store)
    bad = duck(folder).execute(" UNION ALL ".join(
        f"SELECT DISTINCT '{log}', event_id FROM {log}_feed WHERE UID IS NULL OR day IS NULL OR day NOT BETWEEN 1 AND 30"
        for log in ("op", "txn"))).fetchall()
    assert sorted(map(tuple, rejected.select("log", "event_id").collect())) == sorted(bad)
