"""Whitened embeddings: components without correlation and with variance one.

Many vectors are copies of each other. They are grouped first, so every later
step handles a distinct vector once: the number of its copies (or one) is its
weight in the covariance, and its whitened form is joined back to its copies.

Components are counted in steps of 1/1024, as whole numbers, with Python's
integers of any size where products arise. So sums and deviations are exact,
equal vectors stay equal to the last bit, and vectors are centred without a
rounding error before they are multiplied.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.vectors import matrix
from riskweave.session import checkpoint_root

STEPS, OFFSET = 1024, 100_000
#: From this size on a component's steps do not fit a 64-bit number.
MOST = 2.0 ** 52
#: An eigenvalue below this share of the largest is rounding error: nothing varies in that direction.
NO_VARIANCE = 1e-12

Batches = Iterator[pa.RecordBatch]


def _by_length(batches: Batches, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches of vectors of one length each."""
    for batch in batches:
        lengths = pc.list_value_length(batch[column])
        for length in pc.unique(lengths).to_pylist():
            yield length, batch.filter(pc.equal(lengths, length))


def _whole(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of whole numbers as a matrix of Python integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(object)


def _sums(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per length the sum of the weights and the weighted sum of the vectors, exact."""
    def add(batches: Batches) -> Batches:
        total = {}
        for length, batch in _by_length(batches, "x"):
            weight = batch["weight"].to_numpy().astype(object)
            total[length] = total.get(length, 0) + np.append((_whole(batch["x"], length) * weight[:, None]).sum(axis=0), weight.sum())
        for length, sums in total.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * len(sums), pa.int32()), "place": pa.array(range(len(sums)), pa.int32()),
                "value": pa.array([Decimal(v) for v in sums], pa.decimal128(38, 0))})

    parts = distinct.mapInArrow(add, "length int, place int, value decimal(38,0)")
    found = {}
    for row in parts.groupBy("length", "place").agg(F.sum("value").alias("value")).orderBy("length", "place").collect():
        found.setdefault(row.length, []).append(int(row.value))
    return {length: (values[-1], np.array(values[:-1], object)) for length, values in found.items()}


def _covariances(rows: DataFrame, column: str, sums: dict, centred: Callable[[pa.Array, int], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of ``x`` the covariance of what ``centred`` makes of ``column``: one weighted matrix product a batch."""
    def multiply(batches: Batches) -> Batches:
        total = {}
        for length, batch in _by_length(batches, "x"):
            z = centred(batch[column], length)
            total[length] = total.get(length, 0) + z.T @ (z * batch["weight"].to_numpy()[:, None])
        for length, products in total.items():
            i, j = np.indices(products.shape, np.int32)
            yield pa.RecordBatch.from_pydict({"length": pa.array(np.full(products.size, length, np.int32)),
                                              "i": i.ravel(), "j": j.ravel(), "value": products.ravel()})

    parts = rows.mapInArrow(multiply, "length int, i int, j int, value double")
    entries = parts.groupBy("length", "i", "j").agg(F.sum("value").alias("value")).toPandas()
    return {int(length): own.pivot(index="i", columns="j", values="value").to_numpy() / sums[length][0]
            for length, own in entries.groupby("length")}


def whiten(vectors: DataFrame, components: int = 8, weights: str = "copies", id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)`` per vector and main component.

    ``weights`` says what a distinct vector counts in the fit: its ``copies``
    or ``one``; ``n`` is their sum. ``deviation`` is the exact sum of squares
    of ``n`` times the vector less the sum of all, in steps of 1/1024 (null
    beyond 38 digits). ``whitened`` is the vector on the component,
    ``explained`` the component's share of the variance, ``identity_error`` how
    far the covariance of all whitened vectors is from the identity at most.

    Left out are vectors that are null or empty or hold a component that is
    null, not finite or 2**52 or more. Vectors of each length are fitted on
    their own. Where nothing varies, ``whitened`` is null. Repeated rows and
    null ids come back as they went in; other columns are not carried.
    """
    checkpoint_root(vectors.sparkSession)
    # NaN is larger than any number here, so it has no steps either.
    steps = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.when(F.abs(c) < MOST, F.floor(STEPS * c) + OFFSET))
    rows = (vectors.select(F.col(id_col).alias("id"), steps.alias("x"))
            .where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull())))
    weight = F.count("*") if weights == "copies" else F.lit(1).cast("bigint")
    distinct = rows.groupBy("x").agg(weight.alias("weight")).checkpoint()
    sums = _sums(distinct)

    def deviations(x: pa.Array, length: int) -> np.ndarray:
        n, total = sums[length]
        return n * _whole(x, length) - total

    covariances = _covariances(distinct, "x", sums, lambda x, length: (deviations(x, length) / sums[length][0]).astype(np.float64))
    axes, facts = {}, []
    for length, covariance in covariances.items():
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
        real = values > NO_VARIANCE * max(values[0], 0)
        axes[length] = directions / np.sqrt(np.where(real, values, np.nan))
        share = values / np.trace(covariance) if real.any() else np.full(len(values), np.nan)
        facts += [(length, k, sums[length][0], float(e) if e == e else None) for k, e in enumerate(share, 1)]

    def project(batches: Batches) -> Batches:
        for length, batch in _by_length(batches, "x"):
            away = deviations(batch["x"], length)
            squares = [Decimal(s) if s < 10 ** 38 else None for s in (away * away).sum(axis=1)]
            y = (away / sums[length][0]).astype(np.float64) @ axes[length]
            yield pa.RecordBatch.from_pydict({
                "x": batch["x"], "weight": batch["weight"], "deviation": pa.array(squares, pa.decimal128(38, 0)),
                "y": pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), pa.array(y.ravel()))})

    once = distinct.mapInArrow(project, "x array<bigint>, weight bigint, deviation decimal(38,0), y array<double>").checkpoint()
    # Components without variance are not numbers and count as perfect.
    spread = _covariances(once, "y", sums, lambda y, length: matrix(y, axes[length].shape[1]))
    errors = {length: float(np.nanmax(np.abs(c - np.eye(len(c))), initial=0.0)) for length, c in spread.items()}
    facts = vectors.sparkSession.createDataFrame([(*f, errors[f[0]]) for f in facts],
                                                 "length int, component int, n bigint, explained double, identity_error double")
    y = F.when(~F.isnan("y"), F.col("y"))
    # One row for each length and component.
    return (rows.join(once, "x").select("id", F.size("x").alias("length"), "deviation", F.posexplode("y").alias("place", "y"))
            .withColumn("component", F.col("place") + 1).join(F.broadcast(facts), ["length", "component"])
            .select(F.col("id").alias(id_col), "component", "n", "deviation", y.alias("whitened"), "explained", "identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight main components, whitened."""
    rows = whiten(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return rows.withColumn("deviation", F.col("deviation").try_cast("bigint"))
