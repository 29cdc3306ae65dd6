"""Vector links and nearest neighbours against comparing all pairs; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from riskweave.llm.cap_dedup import CapFilters, filters_needed, near_duplicates, pairs_at
from riskweave.llm.hash_search import MultiIndex, nearest

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def _rows(seed, groups=12, size=6, length=32, noise=0.05):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, length))
    return np.vstack([c + noise * draw.normal(size=(size, length)) * np.linalg.norm(c) / length ** 0.5 for c in centres]
                     + [draw.normal(size=(150, length))]).astype(np.float32)


ODD = [(900, None), (901, []), (902, [0.0] * 32), (903, [math.nan] * 32), (904, [1.0, None] * 16),
       (905, [math.inf] * 32), (906, [1.0, 2.0]), (None, [1.0] * 32)]


def test_links_equal_all_pairs(table):
    x = _rows(1)
    x = np.vstack([x, x[:3], x[:1]])  # exact copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(*r, 0) for r in ODD]
    got = {r.vec_id: r for r in near_duplicates(table(rows, SCHEMA)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    for i in range(len(x)):
        seen, open_ = {i}, [i]
        while open_:
            for j in np.flatnonzero(near[open_.pop()]).tolist():
                if j not in seen:
                    seen.add(j)
                    open_.append(j)
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), min(seen), min(seen) == i)
    for i, _ in ODD[:-1]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert near_duplicates(table([], SCHEMA)).count() == 0


def test_index_finds_every_code_within_the_radius():
    draw = np.random.default_rng(4)
    words = draw.integers(0, 1 << 63, (500, 4), dtype=np.uint64)
    words[1:40] = words[0] ^ (np.uint64(1) << draw.integers(0, 63, (39, 4)).astype(np.uint64))
    for radius in (0, 3, 4, 110, 256):
        want = np.flatnonzero(np.bitwise_count(words ^ words[0]).sum(axis=1) <= radius)
        assert MultiIndex(words).within(words[0], radius).tolist() == want.tolist()


def test_nearest_reach_the_recall(table):
    x = _rows(2)
    rows = table([(i, v.tolist(), 0) for i, v in enumerate(x)] + [(*r, 0) for r in ODD], SCHEMA)
    got = nearest(rows, rows.where("vec_id % 5 = 0"), k=5).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hit = total = 0
    for q in range(0, len(x), 5):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        hit += len({r.vec_id for r in own} & set(np.argsort(-score)[:5].tolist()))
        total += 5
    assert hit / total >= 0.9 and {r.query_id for r in got} == set(range(0, len(x), 5))


def test_few_rows_and_ties(table):
    rows = table([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [0.0, 2.0], 0), (3, [0.0, 2.0], 0)], SCHEMA)
    got = nearest(rows, rows.where("vec_id = 1"), k=5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 2, 0.0), (2, 3, 0.0)]
    assert nearest(table([], SCHEMA), table([], SCHEMA)).count() == 0


def made_up_pairs(length, count, seed=1):
    """Rows in which each vector has one partner at a cosine of just over 0.9."""
    rows = np.concatenate(pairs_at(0.901, length, count, seed))
    return rows, [(i, v.tolist()) for i, v in enumerate(rows)]


@pytest.mark.parametrize("length", [1, 2, 8, 32])
def test_every_link_of_short_vectors_is_found(table, length):
    vectors, rows = made_up_pairs(length, 150) if length > 1 else (np.array([[2.0], [3.0], [-1.0]]), [(0, [2.0]), (1, [3.0]), (2, [-1.0])])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near_duplicates(table(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got == dict(enumerate(links.tolist()))


@pytest.mark.parametrize("length, vectors", [(8, 10_000), (32, 1_000_000), (64, 200_000), (64, 100_000_000)])
def test_pairs_at_the_limit_meet_at_every_table_size(length, vectors):
    codewords, sets = filters_needed(length, vectors, 0.9)
    filters, pairs = CapFilters(length, codewords, sets), pairs_at(0.9, length, 2000, seed=5)
    assert np.prod([filters.missed(*pairs, part) for part in range(sets)]) < 1e-5
    rows = [row * sets * codewords ** 2 + number for row, number in map(filters.listed, pairs)]
    assert len(np.unique(np.intersect1d(*rows) // (sets * codewords ** 2))) == 2000


def test_vectors_of_every_length_are_compared_with_their_like(table):
    draw = np.random.default_rng(6)
    many, few = _rows(3), np.repeat(draw.normal(size=(5, 100)), 2, axis=0).astype(np.float32)
    few[1::2] *= 2
    # Some ids stand for a short and a long vector.
    rows = table([(i, v.tolist(), 0) for i, v in enumerate(many)] + [(i + 220, v.tolist(), 0) for i, v in enumerate(few)], SCHEMA)
    got = {r.vec_id: r for r in near_duplicates(rows).collect()}
    assert all((got[i].n_links, got[i].component_id) == (1, i - i % 2) for i in range(222, 230))
    short = {r.vec_id: r.n_links for r in near_duplicates(rows.where("size(embedding) = 32")).collect()}
    assert all(got[i].n_links == short[i] for i in range(220))
    found = nearest(rows, rows.where("vec_id in (0, 221, 225)"), k=3).collect()
    assert sorted((r.query_id, r.rank) for r in found) == [(q, n) for q, times in ((0, 1), (221, 2), (225, 1))
                                                           for n in (1, 2, 3) for _ in range(times)]
    first = {(r.query_id, r.vec_id) for r in found if r.rank == 1}
    assert {(221, 220), (225, 224)} <= first


def test_copies_are_equally_near(table):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(40, 24)).tolist() * 4
    rows = table([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = nearest(rows, rows, k=6).collect()
    for query in range(160):
        own = [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        copies = [i for i in range(query % 40, 160, 40) if i != query]
        assert [i for i, _ in own[:3]] == copies and len({s for _, s in own[:3]}) == 1
        assert own[3][0] < 40 and [i for i, _ in own[3:]] == [own[3][0] + 40 * k for k in range(3)]
