"""Readers for the stored tables.

Every table is read under its declared schema, so a file whose types drift
fails loudly instead of being silently re-typed. Parquet is the main format;
headered CSV (the format of score files and raw log exports) reads under
the same schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.sources.csv_records import csv_records
from riskweave.sources.schemas import TABLES


def table_path(data_dir: str, name: str, ext: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{ext}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` under the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, malformed: str | None = None) -> DataFrame:
    """Read headered CSV files of a known table under its declared schema.

    Columns are matched by their header names and come back in declared order;
    files of one folder must agree in their header. Quoted texts may hold
    commas, line breaks and doubled quotes, and white space is kept; large
    files are read by many tasks all the same. CSV has one empty marker, so
    empty text and null both read back as null. With ``malformed``, a text
    column of that name holds each record that does not fit the header or the
    types, and null for all others.
    """
    known, bad = TABLES[name], malformed or "_malformed"
    layout = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(header=True, **layout).csv(path).columns
    schema = T.StructType([known[c] for c in header]).add(bad, T.StringType())
    rows = csv_records(spark, path).select(F.from_csv("record", schema.toDDL(), {
        **layout, "columnNameOfCorruptRecord": bad}).alias("row"))
    return rows.select(*(F.col("row")[c].alias(c) for c in [*known.names, *([malformed] if malformed else [])]))


# The scoring population's tables, under the names of the training tables
# they stand in for: its logs, and the roster as the user spine.
SCORING_POPULATION = {"op_train": "op_score", "txn_train": "txn_score", "tag_train": "score_roster"}
# Both populations, in the order of their marks in the user ids of ``Tables(..., "both")``.
SPLITS = ("train", "score")
# The training population seen in one half of the month: first and last day of its logs.
PERIODS = {"early": (1, 15), "late": (16, 30)}


def split_and_user(uid: str = "UID") -> list[Column]:
    """The ``split`` and the plain ``UID`` of a user id taken from ``Tables(..., "both")``."""
    return [F.element_at(F.array(*map(F.lit, SPLITS)), F.pmod(uid, F.lit(2)).cast("int") + 1).alias("split"),
            F.shiftright(uid, 1).alias("UID")]


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).op_train``.

    With ``population="score"`` the per-population tables resolve to the
    scoring population (``op_train`` reads ``op_score``, ``tag_train`` reads
    the roster), so every per-user job runs unchanged on either population.
    Their ``day`` values restart, so the two never share context. ``"both"``
    stacks them for jobs that are to be planned only once: a user's id is
    doubled, plus one for scoring users (see ``split_and_user``), and what is
    counted across users must be grouped by ``apart`` as well.
    ``"early"`` and ``"late"`` are the training population with the events of
    that half of the month only; days restart at 1 there too, so features of
    both halves are comparable.
    """

    def __init__(self, spark: SparkSession, data_dir: str, population: str = "train"):
        if population not in (*SPLITS, "both", *PERIODS):
            raise ValueError(f"unknown population {population!r}")
        self.spark = spark
        self.data_dir = data_dir
        self.population = population

    @property
    def apart(self) -> Column | None:
        """What tells events of the two populations apart; None if there is only one."""
        return F.pmod("UID", F.lit(2)) if self.population == "both" else None

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if self.population == "both" and name in SCORING_POPULATION:
            train, score = (getattr(Tables(self.spark, self.data_dir, side), name).withColumn("UID", F.col("UID") * 2 + mark)
                            for mark, side in enumerate(SPLITS))
            return train.unionByName(score)
        if self.population == "score":
            name = SCORING_POPULATION.get(name, name)
        table = read_table(self.spark, self.data_dir, name)
        if self.population in PERIODS and name in ("op_train", "txn_train"):
            first, last = PERIODS[self.population]
            table = (table.filter(F.col("day").between(first, last))
                     .withColumn("day", (F.col("day") - (first - 1)).cast(table.schema["day"].dataType)))
        return table
