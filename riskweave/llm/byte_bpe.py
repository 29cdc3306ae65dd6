"""Byte-level BPE with forced boundaries: encode text to ids and decode ids to text.

A pair of bytes that no vocabulary token contains can never be merged across,
so a cut between the two is certain. Each piece of text is split at such
pairs, the fragments are encoded on their own and their ids concatenated; the
ids equal those of encoding the whole piece. Fragments and pieces repeat a
lot, so workers keep a bounded cache of their ids.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model. The
driver reads it and ships its text with the functions, so workers need no
access to the file.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.pretokens import (CONTRACTION, OTHER, SPACE, PieceIds, added_tokens,
                                     byte_letters, letters_of, packed_ids, piece_patterns, pieces)

#: Contractions, then letters, numbers or other signs with one leading space, then white space.
PIECE = piece_patterns(
    rf"{CONTRACTION}| ?LETTER+| ?NUMBER+| ?{OTHER}+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


#: Texts whose ids are put together at a time.
BATCH_TEXTS = 1000


class BoundaryBPE:
    """Encodes and decodes with one vocabulary; see the module text for the method."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        self._merge = tokenizer.model.tokenize
        tokens = tokenizer.get_vocab(with_added_tokens=False)
        #: Neighbouring bytes that occur inside some token; any other pair marks a cut.
        self.joined = {token[i:i + 2] for token in tokens for i in range(len(token) - 1)}
        self._fragments = PieceIds(self._encode_fragment)
        self._pieces = PieceIds(self._encode_piece)
        self._split, self._added = added_tokens(tokenizer)
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        self._bytes = {i: bytes(map(value.__getitem__, token)) for token, i in tokens.items()}
        self._bytes |= {i: token.encode() for token, i in self._added.items()}

    def fragments(self, piece: str) -> list[str]:
        """A piece as byte letters, split wherever no token holds the two neighbouring bytes."""
        text = letters_of(piece)
        pairs = list(map(str.__add__, text, text[1:]))
        if self.joined.issuperset(pairs):
            return [text]
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def _encode_fragment(self, fragment: str) -> bytes:
        return packed_ids([t.id for t in self._merge(fragment)])

    def _encode_piece(self, piece: str) -> bytes:
        fragments = self.fragments(piece)
        if len(fragments) == 1:
            return self._encode_fragment(fragments[0])
        return b"".join(map(self._fragments.__getitem__, fragments))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        if self._split is None or not self._split.search(text):
            return b"".join(map(self._pieces.__getitem__, pieces(PIECE, text)))
        return b"".join(packed_ids([self._added[part]]) if part in self._added
                        else b"".join(map(self._pieces.__getitem__, pieces(PIECE, part)))
                        for part in self._split.split(text))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> BoundaryBPE:
    return BoundaryBPE(vocabulary)


def _vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        text = file.read()
    kind = json.loads(text)
    if kind["model"]["type"] != "BPE" or (kind.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} holds no byte-level BPE vocabulary")
    return text


def _encoded(codec: BoundaryBPE, texts: pa.Array) -> pa.Array:
    """The ids of a batch of texts as an Arrow list column."""
    parts = []
    for at in range(0, max(1, len(texts)), BATCH_TEXTS):
        ids = [codec.encode(t.as_py() or "") for t in texts[at:at + BATCH_TEXTS]]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("int32")
        parts.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
    return pa.concat_arrays(parts)


def _decoded(codec: BoundaryBPE, ids: pa.Array) -> pa.Array:
    return pa.array((codec.decode(a.values.to_pylist() if a.is_valid else []) for a in ids), pa.string())


def token_ids(text: Column | str, vocabulary_path: str) -> Column:
    """``array<int>``: the ids of each whole text; null and empty texts give an empty array."""
    vocabulary = _vocabulary(vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(_codec(vocabulary), texts)

    return encode(F.col(text) if isinstance(text, str) else text)


def token_text(ids: Column | str, vocabulary_path: str) -> Column:
    """The text that an array of ids stands for; null and empty arrays give an empty text."""
    vocabulary = _vocabulary(vocabulary_path)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return _decoded(_codec(vocabulary), arrays)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(text: Column | str, vocabulary_path: str) -> Column:
    """``struct<ids, text>``: the ids of each whole text and the text decoded from them.

    Takes half the work of ``token_text(token_ids(...))`` beside ``token_ids``,
    for which Spark encodes twice.
    """
    vocabulary = _vocabulary(vocabulary_path)

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        ids = _encoded(codec, texts)
        return pa.StructArray.from_arrays([ids, _decoded(codec, ids)], names=["ids", "text"])

    return both(F.col(text) if isinstance(text, str) else text)


def document_token_digests(spark: SparkSession, data_dir: str,
                           vocabulary_path: str | None = None) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text decoded from them.

    Two runs or two tokenizer builds agree on a document exactly when the
    digests do. Null texts count as empty; repeated documents give repeated rows.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = (spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
             .select("doc_id", round_trip("text", path).alias("coded")))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
