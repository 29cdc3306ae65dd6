"""From raw documents to training windows: filter, de-duplicate and pack.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns what the next one gets as ``docs``; between two steps the rows are
written as Parquet and read again, so a lost executor costs at most the step
it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm import packing, quality, simhash, toxicity
from riskweave.session import scratch_path

QUALITY, TOXICITY = 0.5, 0.5


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules give at least even odds."""
    rules = quality.fit_rules(docs, _labels(spark, sf_dir))
    return docs.where(rules.score("text") >= QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain holds to be clean."""
    model = toxicity.fit_toxicity(docs, _labels(spark, sf_dir))
    return docs.where(model.scores("text")["toxic"] < TOXICITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, dealt to training windows."""
    return packing.pack(docs, packing.word_vocabulary())


STAGES = [("quality", keep_good), ("toxicity", drop_toxic),
          ("near_duplicates", drop_near_copies), ("packing", pack_windows)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of the documents that every stage keeps."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
