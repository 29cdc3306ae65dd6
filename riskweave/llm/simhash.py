"""Near-duplicate documents by SimHash fingerprints, searched with a vantage-point tree.

A fingerprint has a bit set when most of the text's shingle hashes have it
set. Two documents are linked when their fingerprints differ in few bits.

Distinct fingerprints are dealt to shards by a vantage-point tree: a node
holds one fingerprint and a radius; the inner branch gets everything up to
``radius + bits`` away, the outer one everything beyond ``radius``. By the
triangle inequality two fingerprints within ``bits`` of each other always
share a branch, so every linked pair meets in some shard and the rest are
never compared. The tree is built on a sample; every fingerprint is routed
through it. Shards are searched exactly and return one link per fingerprint,
never all pairs, and the links are joined into groups on Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.blocks import in_blocks
from riskweave.operators.components import connected_components
from riskweave.session import checkpoint_root

#: Fingerprints that a shard aims at; more are searched in blocks of this size.
SHARD_ROWS = 40_000
#: Fingerprints that the tree is built on.
TREE_SAMPLE = 20_000
#: A branch is split on no fewer sampled fingerprints than this.
LEAST_SAMPLE = 64
#: Sampled fingerprints that are tried as the vantage point of a branch.
VANTAGES = 24
#: Shingles of one text that are counted at a time.
COUNTED_SHINGLES = 200_000


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased, words are split at ASCII white space, shingles are
    joined by one space and repeats count. A text with fewer words is one
    shingle; one with none has fingerprint zero.
    """
    split = text.encode("utf-8", "replace").lower().split()
    if not split:
        return 0
    words = min(words, len(split))
    joined = b" ".join(split)
    ends = list(accumulate(len(w) + 1 for w in split))
    starts = [0, *ends[:len(ends) - words]]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED_SHINGLES):
        hashes = [digest(joined[a:b - 1], seed) for a, b in
                  zip(starts[at:at + COUNTED_SHINGLES], ends[at + words - 1:])]
        bits = np.unpackbits(np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """``bigint`` column with the bits of each text's fingerprint; null counts as empty."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", words, seed) for t in texts], np.uint64)
                        .view(np.int64))

    return compute(F.col(text) if isinstance(text, str) else text)


def build_tree(sample: np.ndarray, rows: int, bits: int, shard_rows: int = SHARD_ROWS) -> list[tuple]:
    """Nodes ``(vantage, radius, inner, outer)``; a branch is a node number, or ``-1 - shard``.

    A branch is split until its share of ``rows`` fits a shard. Of some vantage
    points and all radii, those with the least work left are taken: the least
    sum of the squares of both branches' sizes. A branch that none of them
    makes smaller stays one shard.
    """
    nodes, shards, open_ = [], 0, [(sample, None)]
    while open_:
        own, slot = open_.pop()
        split = None
        if len(own) >= LEAST_SAMPLE and len(own) / len(sample) * rows > shard_rows:
            choices = []
            for vantage in own[:VANTAGES]:
                within = np.cumsum(np.bincount(np.bitwise_count(own ^ vantage), minlength=65 + bits))
                choices += [(int(within[r + bits]) ** 2 + int(len(own) - within[r]) ** 2, r, int(vantage)) for r in range(64)]
            _, radius, vantage = min(choices)
            away = np.bitwise_count(own ^ np.uint64(vantage))
            if max((away <= radius + bits).sum(), (away > radius).sum()) < 0.9 * len(own):
                split = (np.uint64(vantage), radius, away)
        name = len(nodes) if split else -1 - shards
        if slot:
            nodes[slot[0]][slot[1]] = name
        if split:
            nodes.append([split[0], split[1], None, None])
            open_ += [(own[split[2] <= split[1] + bits], (name, 2)), (own[split[2] > split[1]], (name, 3))]
        else:
            shards += 1
    return [tuple(n) for n in nodes]


def route(tree: list[tuple], points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(shard, positions of the points that it gets)`` for each shard that gets any."""
    open_ = [(0 if tree else -1, np.arange(len(points)))]
    while open_:
        name, at = open_.pop()
        if not len(at):
            continue
        if name < 0:
            yield -1 - name, at
            continue
        vantage, radius, inner, outer = tree[name]
        away = np.bitwise_count(points[at] ^ vantage)
        open_ += [(inner, at[away <= radius + bits]), (outer, at[away > radius])]


def linked(points: np.ndarray, bits: int) -> np.ndarray:
    """Group number of each point; two points within ``bits`` of each other share a group."""
    group = np.full(len(points), -1)
    places, rest, number = np.arange(len(points)), points, 0
    while len(rest):
        stack, places, rest = [places[0]], places[1:], rest[1:]
        while stack:
            i = stack.pop()
            group[i] = number
            near = np.bitwise_count(rest ^ points[i]) <= bits
            if near.any():
                stack += places[near].tolist()
                places, rest = places[~near], rest[~near]
        number += 1
    return group


def _groups(prints: DataFrame, bits: int) -> DataFrame:
    """``(node, component)`` over distinct fingerprints ``(fp, node)`` with a link to another."""
    rows = prints.count()
    sample = np.array([r.fp for r in prints.select("fp").orderBy(F.xxhash64("fp")).limit(TREE_SAMPLE).collect()],
                      np.int64).view(np.uint64)
    tree = build_tree(sample, rows, bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, at in route(tree, batch.column(0).to_numpy().view(np.uint64), bits):
                own = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard, np.int32)), *own.columns],
                                                 names=["shard", "fp", "node"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = linked(rows["fp"].to_numpy().view(np.uint64), bits)
        first = rows["node"].groupby(found).transform("min")
        return pd.DataFrame({"a": rows["node"], "b": first})[rows["node"] != first]

    shards = prints.select("fp", "node").mapInArrow(deal, "shard int, fp bigint, node bigint").checkpoint()
    links = (in_blocks(shards, "shard", F.col("fp"), 2 * SHARD_ROWS)
             .groupBy("shard", "block_a", "block_b").applyInPandas(search, "a bigint, b bigint"))
    return connected_components(links)


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, bits: int) -> DataFrame:
    """``(id, digest, fp, component)`` of every row; ``digest`` tells apart texts that share an id."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("digest"),
                       fingerprints(text_col, words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("id").alias("node")).where("node is not null").checkpoint()
    parts = prints.join(_groups(prints, bits), "node", "left")
    return rows.join(parts.select("fp", F.coalesce("component", "node").alias("component")), "fp", "left")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, bits: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per row: its hex fingerprint and its group's smallest id.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come back as often as they went in. A row with a null id
    belongs to the group of its fingerprint but never names it; a group of
    such rows alone has a null name. Other columns are not carried.
    """
    rows = _grouped(docs, id_col, text_col, words, bits)
    return rows.select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                       F.col("component").alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Columns and names are those of ``docs``. Of rows that repeat that id and
    text, one stays. Rows with a null id are all kept.
    """
    rows = _grouped(docs, id_col, text_col, words, bits).where("id is not null")
    kept = rows.groupBy("component").agg(F.min(F.struct("id", "digest")).alias("k")).select("k.*")
    id_name, digest, place = "__kept_id", "__kept_digest", "__kept_place"
    marked = docs.withColumns({id_name: F.col(id_col).cast("bigint"), digest: F.xxhash64(text_col)})
    kept = kept.select(F.col("id").alias(id_name), F.col("digest").alias(digest))
    same = Window.partitionBy(id_name, digest).orderBy(digest)
    chosen = marked.join(kept, [id_name, digest]).withColumn(place, F.row_number().over(same)).where(F.col(place) == 1)
    return chosen.select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three-word shingles, up to 3 bits apart)."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
