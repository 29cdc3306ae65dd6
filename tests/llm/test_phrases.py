"""Phrase counts and collocations against a plain count of the same texts."""

import re
from collections import Counter
from itertools import groupby

import numpy as np

from riskweave.llm import phrases
from riskweave.llm.phrases import HatTrie, collocations


def _counted(texts):
    """Counts of all phrases as tuples of words; the empty one counts the words."""
    found = Counter()
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            found[()] += len(words)
            for k in (1, 2, 3):
                found.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return found


def _collocations(rows, least, best):
    out = []
    for lang, group in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        f = _counted(text for _, text in group)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        own = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:best], 1)]
    return out


def test_trie_bursts_and_keeps_counts(rng, monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 20)
    trie, want, new = HatTrie(), Counter(), 0
    for _ in range(30):
        codes = [rng.randint(1, 3) << 42 | rng.randint(0, 5) << 21 | rng.randint(0, 40) for _ in range(200)]
        want.update(codes)
        new += trie.add(*np.unique(np.array(codes), return_counts=True))
    held = [c for c in trie.containers()]
    assert {k: v for c in held for k, v in c.items()} == want and new == len(want)
    assert len(held) > 10 and [min(c) for c in held] == sorted(min(c) for c in held)


def test_collocations_match_a_plain_count(table, rng):
    stock = ["New", "york", "the", "city", "of", "É", "straße", "x-y", "a"]
    texts = [rng.choice([" ", "\t", "  "]).join(rng.choice(stock) + rng.choice(["", "", "", ".", "\n", " "]) for _ in range(rng.randint(0, 90)))
             for _ in range(120)]
    rows = [(rng.choice(["en", "de"]), t) for t in texts] + [("en", "New York City, " * 3000), ("en", ""), ("fr", None), ("fr", "one"), ("en", texts[0])]
    made = table([(i, lang, t, 1) for i, (lang, t) in enumerate(rows)] + [(999, None, "so it goes " * 12, 2)], "doc_id bigint, lang string, text string, a int")
    want = _collocations([(lang, t) for lang, t in rows] + [("und", "so it goes " * 12)], 10, 25)
    got = collocations(made, best=25)
    assert [tuple(r) for r in got.orderBy("lang", "rank").collect()] == want


def test_parts_of_a_text_share_phrases(rng, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 7)
    text = " ".join(rng.choice(["a", "bb", "ccc", "d.", "e"]) for _ in range(500)) + " end"
    every = phrases.PairFilter(np.full(phrases.FILTER_BITS // 64, 2 ** 64 - 1, np.uint64))
    found, pairs = Counter(), Counter()
    counter = phrases.Counter(every, most=20)
    for batch in [*counter.count("en", text.encode()), *counter.run()]:
        for row in batch.to_pylist():
            found[tuple(w for w in (row["first"], row["second"], row["third"]) if w)] += row["count"]
    assert found == _counted([text])
    counter = phrases.Counter(most=20)
    for batch in [*counter.count("", text.encode()), *counter.run()]:
        pairs.update({row["pair"] % 2 ** 64: row["count"] for row in batch.to_pylist()})
    two = {p: n for p, n in found.items() if len(p) == 2}
    assert pairs == dict(zip(_digests(list(two)).tolist(), two.values()))


def _digests(pairs):
    return phrases.pair_digests(*(np.array([phrases.xxhash.xxh64_intdigest(p[k]) for p in pairs], np.uint64) for k in (0, 1)))


def test_filter_holds_its_pairs_and_few_others(table):
    pairs = [(f"é{i % 50}", f"w{i}") for i in range(3000)]
    known = phrases.PairFilter.of(table([(int(d),) for d in _digests(pairs).view(np.int64)], "pair bigint"))
    assert known.holds(_digests(pairs)).all() and known.holds(_digests([(b, a) for a, b in pairs])).sum() < 5


def test_no_documents_give_no_phrases(table):
    assert collocations(table([], "lang string, text string")).count() == 0
    assert collocations(table([("en", None), (None, " . ")], "lang string, text string")).count() == 0


def test_only_frequent_digests_are_found_and_known_words_travel():
    counts = {7: 1, 9: 4, 1 << 30: 2, (1 << 36) - 1: 50}
    run = phrases.pa.RecordBatch.from_pydict({"pair": list(counts), "count": list(counts.values())})
    rows = phrases.pa.Table.from_batches([phrases.packed(run, 5)] * 2).to_pylist()
    assert sum(len(r["digests"]) for r in rows) == 3 * 2 * (1 + 4 + 2 + 5)
    found = [phrases.frequent(phrases.pa.Table.from_pylist([r for r in rows if r["share"] == share]), 5)["pair"].to_pylist()
             for share in sorted({r["share"] for r in rows})]
    assert found == [[9], [], [(1 << 36) - 1]]
    none = phrases.Counter(phrases.PairFilter(np.zeros(phrases.FILTER_BITS // 64, np.uint64)))
    assert [r for b in [*none.count("en", b"a b c"), *none.run()] for r in b.to_pylist()] == [
        {"lang": "en", "first": None, "second": None, "third": None, "count": 3}]
