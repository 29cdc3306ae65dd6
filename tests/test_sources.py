"""Readers and sinks: CSV exports read back under the declared schemas, score tables upsert."""

import csv

from pyspark.sql import functions as F

from riskweave.sources import sinks
from riskweave.sources.tables import Tables, read_csv_table
from tests.conftest import assert_frames_match, data_dir


def test_csv_round_trip(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    for name in ("op_train", "txn_train", "tag_train"):
        stored = getattr(t, name)
        path = str(tmp_path / name)
        (stored.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        back = read_csv_table(spark, path, name)
        assert back.schema == stored.schema
        # CSV has one empty marker, so empty text reads back as null.
        want = stored.toPandas().replace({"": None})
        assert_frames_match(back.toPandas(), want)


def test_score_table_upsert(spark, tmp_path):
    table = str(tmp_path / "scores")
    first = spark.createDataFrame([(1, 0.1), (2, 0.2)], "UID bigint, Tag double")
    sinks.upsert_scores(spark, table, first)
    out = sinks.upsert_scores(spark, table, spark.createDataFrame([(2, 1.0), (3, 0.3)],
                                                                  "UID bigint, Tag double"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0.1), (2, 1.0), (3, 0.3)]
    assert sinks.complete_versions(spark, table) == [1, 2]
    assert sinks.current_scores(spark, table).count() == 3


def test_scoring_population_reads_scoring_tables(spark):
    t = Tables(spark, data_dir("sf0.001"), "score")
    train = Tables(spark, data_dir("sf0.001"))
    assert t.op_train.count() == train.op_score.count()
    assert t.tag_train.select("UID").exceptAll(train.score_roster.select("UID")).count() == 0
    assert t.tag_train.filter(F.col("UID").isNull()).count() == 0
