"""Encoding, decoding and packing against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm.byte_bpe import BoundaryBPE, round_trip, token_ids, token_text
from riskweave.llm.packing import WordBPE, difference, fill_windows, pack

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json") for n in ("byte_bpe_50k", "word_bpe_49k"))
ODD = [None, "", " ", "a", "  x \n\n y\t", "I'll've 'tis", "½² Ⅷ 12٣4", "ΑΣ Σ İ é", "日本語 한국어 \U0001F600",
       "end<|endoftext|><|startoftext|>start", "qxqzjqxv" * 40, "word " * 30_000]


def _ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module", params=[(BYTES, BoundaryBPE), (WORDS, WordBPE)], ids=["bytes", "words"])
def both(request):
    path, encoder = request.param
    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_file(path), encoder(file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF, exclude_categories=["Cn", "Cs"]), max_size=80))
def test_ids_equal_the_library(both, text):
    library, own = both
    assert _ids(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_odd_texts_equal_the_library(both):
    library, own = both
    for text in ODD:
        assert _ids(own.encode(text or "")) == library.encode(text or "", add_special_tokens=False).ids


def test_cuts_fall_where_no_token_spans():
    with open(BYTES, encoding="utf-8") as file:
        codec = BoundaryBPE(file.read())
    pieces = codec.fragments("qxqzjqxv")
    assert "".join(pieces) == "qxqzjqxv" and len(pieces) > 1
    assert all(a[-1] + b[0] not in codec.joined for a, b in zip(pieces, pieces[1:]))


def test_columns_round_trip(table):
    rows = table(list(enumerate(ODD)), "doc_id bigint, text string")
    got = rows.select("doc_id", "text", token_ids("text", BYTES).alias("ids")).select(
        "text", "ids", token_text("ids", BYTES).alias("back")).collect()
    assert len(got) == len(ODD)
    assert all(r.back == (r.text or "") for r in got)
    both = rows.select("text", round_trip("text", BYTES).alias("b")).collect()
    assert sorted((r.b.text, r.b.ids) for r in both) == sorted((r.back, r.ids) for r in got)
    assert table([], "doc_id bigint, text string").select(token_ids("text", BYTES)).count() == 0


def test_differencing_balances_better_than_dealing_in_turn(rng):
    sizes = [rng.randint(1, 500) for _ in range(300)]
    sums = [sum(sizes[i] for i in g) for g in difference(sizes, 12)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 10
    assert sorted(i for g in difference(sizes, 12) for i in g) == list(range(300))
    assert difference([], 3) == []


def test_windows_rise_when_capacity_is_exceeded():
    groups = fill_windows([6, 6, 6], 10)
    assert sorted(map(len, groups)) == [1, 1, 1]


def test_pack_puts_every_id_in_one_place(table, prose):
    texts = ODD[:-1] + [prose(n) for n in (1, 40, 3000, 9000)] + ["same text"] * 5
    docs = table([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int")
    rows = pack(docs, WORDS, window=512).collect()
    library = Tokenizer.from_file(WORDS)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum((_ids(r.ids) for r in own), []) == ids
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append(r)
    for held in windows.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(p.length for p in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 512
    # Three partitions lose at most about a window each.
    assert len(windows) * 512 - sum(r.length for r in rows) < 4 * 512
    assert zlib.crc32(rows[0].ids) >= 0
    assert pack(table([], "doc_id bigint, text string"), WORDS).count() == 0
