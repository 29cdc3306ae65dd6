"""Fingerprints against a plain count, and groups against comparing all pairs."""

import numpy as np
import xxhash

from riskweave.llm.simhash import build_tree, fingerprint, keep_one, linked, near_duplicates, route


def _plain(text, n=3):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits(prose):
    for text in ["", " \n", "One", "one  TWO", "Éa É\x85b c d", "a b c a b c a b c"] + [prose(n) for n in (3, 4, 90, 2000)]:
        assert fingerprint(text) == _plain(text)


def _groups(points, bits):
    group = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if bin(points[i] ^ points[j]).count("1") <= bits:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_every_near_pair_shares_a_shard(rng):
    centres = [rng.getrandbits(64) for _ in range(400)]
    points = list({c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3)})
    array = np.array(points, np.uint64)
    tree = build_tree(array, len(array) * 50, 3, shard_rows=4000)
    shards = [set(at.tolist()) for _, at in route(tree, array, 3)]
    assert len(shards) > 4 and max(map(len, shards)) < len(points)
    near = [(i, j) for i in range(len(points)) for j in range(i) if bin(points[i] ^ points[j]).count("1") <= 3]
    assert near and all(any(i in s and j in s for s in shards) for i, j in near)
    found = linked(array[:300], 3)
    want = _groups(points[:300], 3)
    assert len(set(zip(found.tolist(), want))) == len(set(want)) == len(set(found.tolist()))


def test_groups_and_kept_rows(table, prose):
    base = [prose(400) for _ in range(6)]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in base[:3]]
    rows = ([(10 + i, t) for i, t in enumerate(base)] + [(50 + i, t) for i, t in enumerate(near)]
            + [(60, base[0]), (60, base[0]), (70, None), (71, ""), (None, base[1]), (None, "alone"), (80, "x " * 50_000)])
    docs = table([(i, t, "a") for i, t in rows], "doc_id bigint, text string, component string")
    prints = [_plain(t or "") for _, t in rows]
    group = _groups(prints, 3)
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    got = near_duplicates(docs).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, got)) == sorted(key((i, f"{p:016x}", names[g])) for (i, _), p, g in zip(rows, prints, group))
    kept = keep_one(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(n for n in set(names.values()) if n is not None)
    assert sum(r.doc_id is None for r in kept) == 2
    assert kept[0].__fields__ == ["doc_id", "text", "component"]
    empty = table([], "doc_id bigint, text string")
    assert near_duplicates(empty).count() == keep_one(empty).count() == 0
