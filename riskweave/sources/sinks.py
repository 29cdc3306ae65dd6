"""Sinks: versioned output folders, score files and score tables.

Every output named by a caller is a folder of numbered *versions*
(``v=000001``, ``v=000002`` ...). A write always goes to a new version
folder and never replaces or deletes anything already there; a version
counts once its ``_SUCCESS`` marker exists, and readers take the newest
complete one. So a job stopped half-way leaves its previous output in force,
and a rerun simply writes the next version: the output is replaced without
duplicates and without removing files.

Score files are headered CSV folders with columns ``UID,Tag``, one part file
per task, so writing them never funnels the scores through one task. A
*score table* is a versioned parquet folder of ``(UID, Tag)``; an upsert
reads the newest version, replaces the rows of the updated users and writes
the next version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.schemas import USER_SCORES

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file (not a folder) on its file system."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written folder has its ``_SUCCESS`` marker."""
    return "_SUCCESS" in list_names(spark, path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[len(VERSION_PREFIX):]) for n in list_names(spark, root)
                  if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit())


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    return [v for v in _versions(spark, root)
            if is_complete(spark, os.path.join(root, f"{VERSION_PREFIX}{v:06d}"))]


def next_version(spark: SparkSession, root: str) -> str:
    """A new, unused version folder under ``root`` (after every existing one)."""
    versions = _versions(spark, root)
    return os.path.join(root, f"{VERSION_PREFIX}{(versions[-1] + 1) if versions else 1:06d}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    versions = complete_versions(spark, root)
    return os.path.join(root, f"{VERSION_PREFIX}{versions[-1]:06d}") if versions else None


def write_version(spark: SparkSession, writer: DataFrameWriter, root: str,
                  fmt: str = "parquet") -> str:
    """Save through ``writer`` into a new version folder under ``root``; return that folder."""
    target = next_version(spark, root)
    writer.mode("errorifexists").format(fmt).save(target)
    return target


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest complete parquet version under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_scores(scores: DataFrame, path: str) -> str:
    """Write (UID, Tag) as a headered CSV score file in a new version under ``path``."""
    writer = (scores.select(F.col("UID").cast("bigint"), F.col("Tag").cast("double"))
              .write.option("header", True))
    return write_version(scores.sparkSession, writer, path, "csv")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file: the newest complete version under ``path``, or ``path`` itself."""
    source = latest_version(spark, path) or path
    return spark.read.schema(USER_SCORES).option("header", True).csv(source)


def current_scores(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a score table, or None when it has none."""
    path = latest_version(spark, table)
    return spark.read.parquet(path) if path else None


def upsert_scores(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Insert or replace (UID, Tag) rows by UID and return the new current table."""
    updates = updates.select(F.col("UID").cast("bigint"), F.col("Tag").cast("double"))
    current = current_scores(spark, table)
    merged = updates if current is None else (
        current.join(updates.select("UID"), "UID", "left_anti").unionByName(updates))
    target = write_version(spark, merged.write, table)
    return spark.read.parquet(target)
