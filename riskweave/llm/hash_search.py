"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors so that the signs of their
components keep as much of them as possible; several rotations give a code of
several 64-bit words. Two codes that differ in few bits agree closely in at
least one word (the pigeonhole principle), so each word has an index of its
values, and looking up the values near a query's words finds every code within
the search radius. Those are ranked by their exact cosine.

The radius is the one within which the sample's own nearest neighbours lie.
Vectors of each length have rotations and a radius of their own. Rows and queries meet block by block, each block with its own indexes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.vectors import matrix, unit, usable

#: Vectors of a length that rotations and radius are learned on, chosen by the hash of their id.
SAMPLE_ROWS = 8_000
#: Sampled vectors whose nearest neighbours set the radius, and the share of those to be within it.
SAMPLE_QUERIES, WITHIN = 400, 0.98
WORDS, ROUNDS = 4, 25
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 8_192


def learn_rotation(rows: np.ndarray, seed: int, bits: int = 64) -> np.ndarray:
    """A matrix whose products with unit vectors lose little when only their signs are kept."""
    draw = np.random.default_rng(seed)
    length = rows.shape[1]
    # Fewer components than bits are spread over all bits, more are reduced to the main ones.
    base = (np.linalg.svd(rows, full_matrices=len(rows) < bits)[2][:bits].T if length > bits
            else np.eye(length, bits) if length == bits else np.linalg.qr(draw.normal(size=(bits, length)))[0].T)
    spread = rows @ base
    turn = np.linalg.qr(draw.normal(size=(base.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.sign(spread @ turn).T @ spread)
        turn = (u @ v).T
    return base @ turn


def codes(rows: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
    """One 64-bit word of signs per rotation."""
    return np.hstack([np.packbits(rows @ r > 0, axis=1).view(np.uint64) for r in rotations])


class MultiIndex:
    """An index of the distinct values of each word of some codes."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.tables = [np.unique(w, return_inverse=True) for w in words.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in up to ``radius`` bits."""
        each, more = divmod(radius, len(code))
        near = np.zeros(len(self.words), bool)
        for i, ((values, place), word) in enumerate(zip(self.tables, code)):
            # If every word were further away than this, the sum would be over the radius.
            near |= (np.bitwise_count(values ^ word) <= each - (i > more))[place]
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.words[found] ^ code).sum(axis=1) <= radius]


def learn_radius(rows: np.ndarray, rotations: list[np.ndarray], k: int) -> int:
    """Bits within which ``WITHIN`` of the sampled rows' ``k`` nearest neighbours lie."""
    queries = rows[:SAMPLE_QUERIES]
    score = queries @ rows.T
    np.fill_diagonal(score, -2)
    nearest = np.argsort(-score, axis=1)[:, :min(k, len(rows) - 1)]
    words = codes(rows, rotations)
    away = np.bitwise_count(words[:len(queries), None] ^ words[nearest]).sum(axis=2)
    return int(np.quantile(away, WITHIN)) if away.size else 64 * len(rotations)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` rows with the largest cosine to each query.

    A query never finds rows with its own id. Ties go to the smaller id. With
    fewer than ``k`` other rows all are returned. A block in which fewer than
    ``k`` codes are within the radius is searched with a larger one. Rows
    without a usable vector (see ``vectors.usable``) neither ask nor answer.
    Only vectors of equal length are compared; an id with vectors of several
    lengths has ``k`` answers for each. Repeated rows answer once. Other columns
    are not carried.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    sizes = rows.groupBy("length").agg(F.count("*").alias("rows"))
    blocks = F.broadcast(sizes.join(asked.groupBy("length").agg(F.count("*").alias("queries")), "length").select(
        "length", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("row_blocks"),
        F.ceil(F.col("queries") / BLOCK_QUERIES).cast("int").alias("query_blocks")))

    def learn(key: tuple, group: pa.Table) -> pa.Table:
        order = np.lexsort((group["id"].to_numpy(), group["place"].to_numpy()))[:SAMPLE_ROWS]
        known = unit(matrix(group["vector"], key[0].as_py())[order])
        rotations = [learn_rotation(known, seed) for seed in range(WORDS)]
        return pa.table({"length": pa.array([key[0].as_py()], pa.int32()), "rotations": [np.ravel(rotations)],
                         "radius": pa.array([learn_radius(known, rotations, k)], pa.int32())})

    # Hashes are spread evenly, so the lowest ones are found without sorting all rows.
    low = (F.col("place") / 2.0 ** 64 + 0.5) * F.col("rows") < 2 * SAMPLE_ROWS
    sample = (rows.withColumn("place", F.xxhash64("id")).join(F.broadcast(sizes), "length").where(low)
              .dropDuplicates(["id", "length"]).select("length", "id", "place", "vector"))
    learned = {r.length: (np.array(r.rotations).reshape(WORDS, r.length, -1), r.radius) for r in
               sample.groupBy("length").applyInArrow(learn, "length int, rotations array<double>, radius int").collect()}

    def search(key: tuple, group: pa.Table) -> pa.Table:
        length = key[0].as_py()
        rotations, radius = learned[length]
        asks = group["asks"].to_numpy()
        ids, own = group["id"].to_numpy(), matrix(group["vector"], length)
        ids, own, ask_ids, ask = ids[~asks], own[~asks], ids[asks], own[asks]
        found = []
        if len(ids) and len(ask_ids):
            units, ask_units = unit(own), unit(ask)
            index = MultiIndex(codes(units, rotations))
            for query, vector, code in zip(ask_ids, ask_units, codes(ask_units, rotations)):
                reach = radius
                while True:
                    at = index.within(code, reach)
                    at = at[ids[at] != query]
                    if len(at) >= k or reach >= 64 * WORDS:
                        break
                    reach += 16
                # Row by row, so that equal vectors have equal scores to the last bit.
                score = (units[at] * vector).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), query), ids[at][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"length": np.full(len(columns[0]), length, np.int32),
                         **dict(zip(("query_id", "id", "score"), columns))})

    def dealt(frame: DataFrame, asks: bool) -> DataFrame:
        own, others = ("query_blocks", "row_blocks") if asks else ("row_blocks", "query_blocks")
        block, every = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        names = ("asked", "answering") if asks else ("answering", "asked")
        return frame.dropDuplicates(["id", "length"]).join(blocks, "length").select(
            "length", "id", "vector", F.lit(asks).alias("asks"), block.cast("int").alias(names[0]), every.alias(names[1]))

    found = (dealt(rows, False).unionByName(dealt(asked, True)).groupBy("length", "asked", "answering")
             .applyInArrow(search, "length int, query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id", "length").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to each one whose id is divisible by 50."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
