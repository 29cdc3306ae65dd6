"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors that lean towards it by more
than a threshold. Near vectors lean towards the same directions, so pairs are
only looked for among the vectors of one filter and then checked by their
exact cosine. Directions are pairs of codewords, one for each half of a
rotated vector: from two short lists of scores a vector finds all filters over
the threshold without looking at most of the others.

More vectors get more and narrower filters, so that the rows of a filter stay
few. A pair may meet in no filter of a set, so independent sets are added until
hardly any pair at the cosine limit is missed by all of them. Vectors of each
length have filters of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.blocks import in_blocks
from riskweave.llm.vectors import matrix, unit, usable
from riskweave.operators.components import connected_components
from riskweave.session import checkpoint_root

#: Filters of a set that an average vector is in.
FILTERS_OF_VECTOR = 24
#: Share of the pairs at the cosine limit that may meet in no filter, and random pairs that it is computed from.
MISSED, TRIED_PAIRS = 1e-6, 2000
#: Where more sets would be needed, filters are made wider instead.
MOST_SETS = 40
#: Shorter vectors are filtered as if zeros followed, because halves of few components have few directions.
LEAST_LENGTH = 8
#: Vectors that an average filter aims at; it decides the number of codewords.
FILTER_ROWS = 256
LEAST_CODEWORDS = 128
#: Vectors with one first codeword that a task gets at most (twice as many in a pair of blocks).
BLOCK_ROWS = 20_000
#: Vectors that are compared in one matrix product.
TILE = 1024


def score_over(length: int, share: float) -> float:
    """The score that a unit vector exceeds with this share of all filters.

    Both codewords of a filter together have length root two, so its score is
    root two times the cosine between two random directions.
    """
    if share >= 1:
        return -np.inf
    angle = np.linspace(0, np.pi, 500_001)
    within = np.cumsum(np.sin(angle) ** (length - 2))
    return 2 ** 0.5 * np.cos(np.interp(share, within / within[-1], angle))


class CapFilters:
    """``codewords`` squared filters in each of ``sets`` sets, the same for the same arguments."""

    def __init__(self, length: int, codewords: int, sets: int, seed: int = 17):
        self.codewords, self.sets = codewords, sets
        wide = max(length, LEAST_LENGTH)
        self.half = wide // 2
        self.turns, self.words = [], []
        for part in range(sets):
            draw = np.random.default_rng([seed, length, codewords, part])
            self.turns.append(np.linalg.qr(draw.normal(size=(wide, wide)))[0][:length])
            self.words.append([unit(draw.normal(size=(codewords, n))) for n in (self.half, wide - self.half)])
        self.threshold = score_over(wide, FILTERS_OF_VECTOR / codewords ** 2)

    def halves(self, rows: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of both halves of each vector with the codewords of one set."""
        turned, (a, b) = rows @ self.turns[part], self.words[part]
        return turned[:, :self.half] @ a.T, turned[:, self.half:] @ b.T

    def listed(self, rows: np.ndarray, sets: range | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(row, filter)`` for every filter over the threshold, of all sets or some."""
        found = []
        for part in range(self.sets) if sets is None else sets:
            for at in range(0, len(rows), TILE):
                first, second = self.halves(rows[at:at + TILE], part)
                row, a = np.nonzero(first >= self.threshold - second.max(axis=1, keepdims=True))
                hit, b = np.nonzero(second[row] >= (self.threshold - first[row, a])[:, None])
                found.append((row[hit] + at, (part * self.codewords + a[hit]) * self.codewords + b))
        rows_, filters = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        return rows_, filters


    def missed(self, first: np.ndarray, second: np.ndarray, part: int) -> float:
        """Share of the pairs of equal rows that meet in no filter of a set; never 0, as few pairs are tried."""
        held = [row * self.codewords ** 2 + number % self.codewords ** 2
                for row, number in (self.listed(rows, range(part, part + 1)) for rows in (first, second))]
        met = np.unique(np.intersect1d(*held) // self.codewords ** 2)
        return (len(first) - len(met) + 1) / (len(first) + 1)


@lru_cache(maxsize=2)
def _filters(length: int, codewords: int, sets: int) -> CapFilters:
    return CapFilters(length, codewords, sets)


def pairs_at(cosine: float, length: int, count: int, seed: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors with the given cosine."""
    draw = np.random.default_rng(seed)
    first, other = unit(draw.normal(size=(count, length))), draw.normal(size=(count, length))
    aside = unit(other - (other * first).sum(axis=1, keepdims=True) * first)
    return first, cosine * first + (1 - cosine ** 2) ** 0.5 * aside


def filters_needed(length: int, vectors: int, cosine: float) -> tuple[int, int]:
    """``(codewords, sets)`` with which at most ``MISSED`` of the pairs at ``cosine`` meet in no filter."""
    if vectors <= FILTERS_OF_VECTOR:
        return 1, 1  # comparing all of so few takes less than filters do
    codewords = LEAST_CODEWORDS
    while codewords ** 2 * FILTER_ROWS < vectors * FILTERS_OF_VECTOR:
        codewords *= 2
    # Pairs of one component have no angle in between; two stand for them.
    pairs = pairs_at(min(max(cosine, -1), 1), max(length, 2), TRIED_PAIRS)
    while codewords > 4:
        # Sets are alike and independent: the first ones tell how many it takes.
        tried = CapFilters(max(length, 2), codewords, 3)
        missed = np.mean([tried.missed(*pairs, part) for part in range(tried.sets)])
        if missed ** MOST_SETS <= MISSED:
            return codewords, int(np.ceil(np.log(MISSED) / np.log(missed)))
        codewords //= 2
    return 1, 1  # one filter that holds every vector


def _meet_earlier(filters: CapFilters, a: np.ndarray, b: np.ndarray, before: int) -> np.ndarray:
    """Which pairs of a row of ``a`` and one of ``b`` share a filter with a lower number than ``before``."""
    sets = range(-(-before // filters.codewords ** 2))
    if not sets:
        return np.zeros((len(a), len(b)), bool)
    (row_a, in_a), (row_b, in_b) = filters.listed(a, sets), filters.listed(b, sets)
    shared = np.intersect1d(in_a[in_a < before], in_b)
    held = []
    for n, row, own in ((len(a), row_a, in_a), (len(b), row_b, in_b)):
        member = np.zeros((n, len(shared)), np.float32)
        keep = np.isin(own, shared)
        member[row[keep], np.searchsorted(shared, own[keep])] = 1
        held.append(member)
    return held[0] @ held[1].T > 0


def _link(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower each root to the smallest one that the pairs ``(a, b)`` connect it with."""
    while True:
        before = roots.copy()
        low = np.minimum(roots[a], roots[b])
        for end in (roots[a], roots[b], a, b):
            np.minimum.at(roots, end, low)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def links_of(filters: CapFilters, rows: np.ndarray, ids: np.ndarray, copies: np.ndarray, own: np.ndarray,
             word: int, one_block: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector found in the filters of a first codeword, and its smallest partner's place.

    A pair counts in its first common filter only. With two blocks, only pairs
    between them count.
    """
    order = np.argsort(ids, kind="stable")
    rows, copies, own = rows[order], copies[order], own[order]
    count, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    first, second = filters.halves(rows, word // filters.codewords)
    over = first[:, word % filters.codewords, None] + second >= filters.threshold
    for b in np.flatnonzero(over.sum(axis=0) > 1):
        held = np.flatnonzero(over[:, b])
        tiles = [held[i:i + TILE] for i in range(0, len(held), TILE)]
        for i, x in enumerate(tiles):
            for y in tiles[i:]:
                near = rows[x] @ rows[y].T >= cosine
                if x is y:
                    near = np.triu(near, 1)
                if not one_block:
                    near &= own[x][:, None] != own[y]
                if not near.any():
                    continue
                x_, y_ = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                near = near[np.ix_(x_, y_)]
                near &= ~_meet_earlier(filters, rows[x[x_]], rows[y[y_]], word * filters.codewords + b)
                count[x[x_]] += near @ copies[y[y_]]
                count[y[y_]] += near.T @ copies[x[x_]]
                a, c = np.nonzero(near)
                roots = _link(roots, x[x_][a], y[y_][c])
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return count[back], order[roots][back]


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.9) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` per row: its direct links and its group's smallest id.

    Two vectors are linked when their cosine in double precision is at least
    ``cosine``; of the pairs right at this limit, about one in a million
    (``MISSED``) is not found, of nearer ones fewer. Equal vectors are compared once and counted each. Only vectors
    of equal length are compared. Rows without a usable vector (see
    ``vectors.usable``) have no links and are groups of their own. Rows with a
    null id come back with nulls. Other columns are not carried.
    """
    checkpoint_root(vectors.sparkSession)
    everyone = vectors.select(F.col(id_col).cast("bigint").alias("id"))
    good = usable(vectors, id_col, vector_col).withColumn("same", F.struct("length", F.xxhash64("vector"), F.hash("vector")))
    distinct = (good.groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("copies"),
                                         F.min_by("vector", "id").alias("vector")).checkpoint())
    needed = {r.length: filters_needed(r.length, r["count"], cosine)
              for r in distinct.groupBy(F.size("vector").alias("length")).count().collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for length in sorted(lengths.unique().to_pylist()):
                filters, alike = _filters(length, *needed[length]), batch.filter(pc.equal(lengths, length))
                for at in range(0, alike.num_rows, TILE):
                    part = alike.slice(at, TILE)
                    row, number = filters.listed(unit(matrix(part.column(2), length)))
                    row, word = np.unique(np.stack([row, number // filters.codewords]), axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(word), length, np.int32)), pa.array(word.astype(np.int32)),
                         *part.take(pa.array(row)).columns], names=["length", "word", "node", "copies", "vector"])

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        length, word, a, b = (k.as_py() for k in key)
        ids = rows["node"].to_numpy()
        count, root = links_of(_filters(length, *needed[length]), unit(matrix(rows["vector"], length)), ids,
                               rows["copies"].to_numpy(), rows["own"].to_numpy(), word, a == b, cosine)
        found = count > 0
        return pa.table({"a": ids[found], "b": ids[root][found], "links": count[found]})

    element = good.schema["vector"].dataType.simpleString()
    dealt = distinct.select("node", "copies", "vector").mapInArrow(
        deal, f"length int, word int, node bigint, copies bigint, vector {element}")
    links = (in_blocks(dealt, ["length", "word"], F.col("node"), BLOCK_ROWS)
             .groupBy("length", "word", "block_a", "block_b")
             .applyInArrow(search, "a bigint, b bigint, links bigint").checkpoint())
    groups = connected_components(links)
    found = (distinct.select("same", "node", "copies")
             .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    linked = good.select("id", "same").join(found, "same").where("n_links > 0").select("id", "n_links", "component")
    # A repeated row has the links of its id, however often that id comes.
    linked = linked.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return (everyone.join(linked, "id", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding, at a cosine of 0.9 or more."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
