"""Exact duplicates among documents that keep arriving.

A stream of files runs into a keyed state that never expires and lives on disk
(RocksDB): for every text's digest the document that stays, the place of its
content (file and row) and the number of copies. More files can be added at any
time; a restarted stream goes on where it stopped.

A digest that was seen before is a hit, not yet a copy. The full text of every
hit is compared with the content at the place that the state names; texts that
merely share a digest are then grouped by the texts themselves.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.session import scratch_path
from riskweave.streaming.jobs import read_stream

ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
           # Else every part of the state takes megabytes of disk before it holds anything.
           "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
#: Copies of one text that are compared in one task.
SHARE_COPIES = 10_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``(id, place, text, digest)`` of every row; null texts are empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"),
                       F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def follow_texts(spark: SparkSession, path: str, state_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256, files_per_trigger: int = 1000,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream of the documents under ``path`` into the state kept in ``state_dir``."""
    docs = read_stream(spark, path, spark.read.parquet(path).schema, files_per_trigger)
    state = (_texts(docs, id_col, text_col, digest).groupBy("digest")
             .agg(F.max(F.struct("id", "place")).alias("stays"), F.count("*").alias("copies")))
    log = os.path.join(state_dir, "log")
    # Ids and counts only grow, so a batch that is written twice changes nothing.
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(log)))
    before = {key: spark.conf.get(key, None) for key in ROCKSDB}
    for key, value in ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, digest)`` of every document under ``path``.

    Of equal texts the row with the largest id stays, of rows that repeat it
    the last one by file and row; a row without an id stays only if no copy has
    one. Null texts are empty. Files added to ``path`` later are taken in by
    another call with the same ``state_dir``. Other columns are not carried.
    """
    state_dir = state_dir or scratch_path(spark, "exact_dedup")
    follow_texts(spark, path, state_dir, id_col, text_col, digest).awaitTermination()
    rows = _texts(spark.read.parquet(path), id_col, text_col, digest)
    log = spark.read.schema(rows.select("digest", F.struct("id", "place").alias("stays"), F.lit(1).cast("bigint").alias("copies"))
                            .schema).parquet(os.path.join(state_dir, "log"))
    state = log.groupBy("digest").agg(F.max("stays").alias("stays"), F.max("copies").alias("copies"))

    # Each hit meets the content that the state points at; many copies of a text are compared in several tasks.
    shares = F.ceil(F.col("copies") / SHARE_COPIES).cast("int")
    hits = rows.join(state.where("copies > 1"), "digest").withColumn("share", F.pmod(F.xxhash64("id", "place"), shares).cast("int")).checkpoint()
    contents = hits.where(F.col("place") == F.col("stays.place")).select(
        "digest", F.col("text").alias("content"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    others = hits.join(contents, ["digest", "share"]).where("text != content").select("id", "place", "text", "digest").checkpoint()
    found = rows.select("id", "place", "digest").join(state, "digest")
    if not others.isEmpty():
        found = _parted(found, others)
    return found.select(F.col("id").alias(id_col), F.col("stays.id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("place") == F.col("stays.place")).alias("kept"), "digest")


def _parted(found: DataFrame, others: DataFrame) -> DataFrame:
    """``found`` after the rows ``others``, which only share a digest with the text that stays, form groups of their own."""
    groups = others.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("stays"), F.count("*").alias("copies"))
    own = others.join(groups, ["digest", "text"]).select("digest", "id", "place", "stays", "copies")
    fewer = others.groupBy("digest").agg(F.count("*").alias("fewer"))
    rest = found.join(others.select("place"), "place", "left_anti").join(fewer, "digest", "left")
    return rest.withColumn("copies", F.col("copies") - F.coalesce("fewer", F.lit(0))).select(own.columns).unionByName(own)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    rows = exact_duplicates(spark, os.path.join(data_dir, "documents.parquet"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
