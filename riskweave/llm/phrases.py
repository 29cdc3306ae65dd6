"""Collocations: phrases whose words keep company more often than their parts suggest.

Most words, pairs and phrases are rare, so only digests of them are counted at first, which
take three bytes each on their way: pairs, then words and the phrases of three words
whose pairs are both frequent. A Bloom filter of fixed size tells tasks which are frequent. It may let
a rare one pass but never stops a frequent one; what passes is counted by its words.
A task keeps those counts in a HAT-trie: a shallow trie over word numbers whose leaves are hash containers,
which burst into a branch of smaller ones when they grow too large. When the
trie is full, whole subtrees leave it as sorted runs. Runs are dealt out by
language and the first two words and merged there, so a very common first word
is spread over many tasks and its phrases were added up before they travelled.

Words are split and lower-cased as bytes; nothing but ``A-Z`` changes.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root

#: Phrases that a task holds at most, apart from those of the text it is reading.
TRIE_PHRASES = 1_000_000
#: Digests that a task holds at most, repeats included, apart from those of the text it is reading.
TASK_DIGESTS = 4_000_000
#: Phrases in a hash container before it bursts.
CONTAINER_PHRASES = 8_192
#: Bytes of text whose words are numbered at a time, and different words that a task numbers before it starts anew.
PART_BYTES, TASK_WORDS = 1 << 21, 1 << 19
#: Bits of a digest, and those of them that travel; the leading ones say where to.
DIGEST_BITS, SENT_BITS = 36, 24
#: Bits of the filter of frequent phrases.
FILTER_BITS = 1 << 27
#: Numbers of 64 such bits that travel together.
PAGE = 1 << 12

#: Bits of a word's number; three of them make the number of a phrase.
WORD_BITS = 21
WORD = (1 << WORD_BITS) - 1
#: Capitals to small letters, tab to space, and every mark that ends a piece to a line feed.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Numbers(dict):
    """Words numbered from 1 as they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\n": 0})
        self.digests = array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.digests.append(xxhash.xxh64_intdigest(word))
        return number


def pair_digests(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of word digests; ``first`` may be pairs too, and ``second`` 0 for single words."""
    mixed = ((first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + (first >> np.uint64(31)))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed >> np.uint64(64 - DIGEST_BITS)


class PairFilter:
    """A Bloom filter of digests of word pairs with two bits for each."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(pairs: np.ndarray) -> np.ndarray:
        """The bits of each pair, in two rows."""
        return np.stack([pairs, pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)]) % np.uint64(FILTER_BITS)

    def __or__(self, other: PairFilter) -> PairFilter:
        return PairFilter(self.bits | other.bits)

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        places = self.places(pairs)
        return (self.bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).all(axis=0)

    @classmethod
    def of(cls, pairs: DataFrame) -> PairFilter:
        """The filter that holds the digests in the only column of ``pairs``; only its bits reach the driver."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(cls.places(batch.column(0).to_numpy().view(np.uint64)))
                yield pa.RecordBatch.from_pydict({"slot": (places >> np.uint64(6)).astype(np.int32),
                                                  "bit": (np.uint64(1) << (places & np.uint64(63))).view(np.int64)})

        def page(slots: pa.Table) -> pa.Table:
            own = np.zeros(PAGE, np.int64)
            own[slots["slot"].to_numpy() % PAGE] = slots["bits"].to_numpy()
            return pa.table({"page": pa.array([slots["slot"][0].as_py() // PAGE], pa.int32()), "bits": [own.tobytes()]})

        slots = pairs.mapInArrow(place, "slot int, bit bigint").groupBy("slot").agg(F.bit_or("bit").alias("bits"))
        pages = slots.groupBy((F.col("slot") / PAGE).cast("int")).applyInArrow(page, "page int, bits binary").collect()
        bits = np.zeros(FILTER_BITS // 64, np.uint64)
        for row in pages:
            bits[row.page * PAGE:(row.page + 1) * PAGE] = np.frombuffer(row.bits, np.uint64)
        return cls(bits)


class HatTrie:
    """Counts of phrases, keyed by phrase number; a branch holds phrases with the same leading words."""

    def __init__(self, depth: int = 0):
        self.shift = WORD_BITS * (2 - depth)
        self.branches: dict[int, dict[int, int] | HatTrie] = {}

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> int:
        """Add counts of ``phrases`` (ascending, each once); returns how many of them are new."""
        leading = phrases >> self.shift & WORD
        starts = np.flatnonzero(np.diff(leading, prepend=-1))
        keys, values, new = phrases.tolist(), counts.tolist(), 0
        for word, start, end in zip(leading[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            held = self.branches.get(word)
            if held is None:
                held = self.branches[word] = dict(zip(keys[start:end], values[start:end]))
                new += len(held)
            elif isinstance(held, HatTrie):
                new += held.add(phrases[start:end], counts[start:end])
                continue
            else:
                before, known = len(held), held.get
                for phrase, count in zip(keys[start:end], values[start:end]):
                    held[phrase] = known(phrase, 0) + count
                new += len(held) - before
            if len(held) > CONTAINER_PHRASES and self.shift:
                burst = self.branches[word] = HatTrie(3 - self.shift // WORD_BITS)
                burst.add(*_sorted([held]))
        return new

    def containers(self) -> Iterator[dict[int, int]]:
        """The hash containers in the order of their phrases."""
        for word in sorted(self.branches):
            held = self.branches[word]
            yield from held.containers() if isinstance(held, HatTrie) else [held]


def _sorted(containers: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of some containers in order, with their counts."""
    phrases = np.fromiter(chain.from_iterable(containers), np.int64)
    counts = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, len(phrases))
    order = np.argsort(phrases)
    return phrases[order], counts[order]


def phrases_in(words: np.ndarray, carried: int, digests: np.ndarray,
               known: PairFilter | None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Where phrases start that end after the first ``carried`` words, and their digests, by number of words.

    These are all pairs or, with ``known`` pairs, all words, the pairs that are
    known, and the phrases of three words both pairs of which are.
    """
    own = digests[words]
    two = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    found = {2: (two, pair_digests(own[two], own[two + 1]))}
    if known:
        two, pairs = found[2] = tuple(part[known.holds(found[2][1])] for part in found[2])
        follows = np.flatnonzero(np.diff(two) == 1)
        one, three = np.flatnonzero(words), two[follows]
        found |= {1: (one, pair_digests(own[one], np.uint64(0))), 3: (three, pair_digests(pairs[follows], own[three + 2]))}
    return {size: tuple(part[starts > carried - size] for part in (starts, of)) for size, (starts, of) in found.items()}


class Counter:
    """Counts phrases within bounded memory; what it has counted comes out as sorted runs.

    Without ``known`` phrases it counts digests of all pairs. With them it counts known phrases of up to
    three words per language or, if not ``named``, digests of all words and of the phrases of three words with known pairs.
    """

    def __init__(self, known: PairFilter | None = None, most: int | None = None, named: bool = True):
        self.known, self.named = known, named and known is not None
        self.most = most or (TRIE_PHRASES if self.named else TASK_DIGESTS)
        self._empty()

    def _empty(self) -> None:
        self.numbers, self.tries, self.words, self.digests, self.held = Numbers(), {}, {}, [], 0

    def count(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Count the phrases of a text, some million words at a time."""
        text, start, carried = text.translate(PLAIN), 0, []
        while start < len(text):
            # A part ends at a space or, failing that, with the text; the next one starts with its last two words.
            end = text.find(b" ", start + PART_BYTES)
            end = len(text) if end < 0 else end
            words = carried + [w for w in text[start:end].replace(b"\n", b" \n ").split(b" ") if w]
            numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            found = phrases_in(numbers, len(carried), np.array(self.numbers.digests), self.known)
            if self.named:
                self._add(lang, numbers, found)
                self.words[lang] = self.words.get(lang, 0) + int(np.count_nonzero(numbers[len(carried):]))
            else:
                self.digests += [of for size, (_, of) in found.items() if size != 2 or not self.known]
                self.held = sum(map(len, self.digests))
            carried, start = words[-2:], end
            if self.held > self.most or self.named and len(self.numbers) > TASK_WORDS:
                yield from self.run()
            elif len(self.numbers) > TASK_WORDS:
                self.numbers = Numbers()

    def _add(self, lang: str, numbers: np.ndarray, found: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        phrases = []
        for size, (starts, digests) in found.items():
            starts = starts[self.known.holds(digests)]
            phrases.append(sum(numbers[starts + k] << WORD_BITS * (2 - k) for k in range(size)))
        self.held += self.tries.setdefault(lang, HatTrie()).add(*np.unique(np.concatenate(phrases), return_counts=True))

    def count_all(self, texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            yield from self.count(lang, b"\n".join(own))

    def run(self) -> Iterator[pa.RecordBatch]:
        """All digests, or all subtrees as sorted runs of phrases and the words of each language; nothing is held afterwards."""
        if self.digests:
            pairs, counts = np.unique(np.concatenate(self.digests), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs.view(np.int64), "count": counts})
        words = pc.cast(pa.array([None if w == b"\n" else w for w in self.numbers], pa.binary()),
                        options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
        for lang, trie in self.tries.items():
            waiting, size = [], 0
            for held in trie.containers():
                waiting.append(held)
                size += len(held)
                if size > 50_000:
                    yield self._batch(lang, words, *_sorted(waiting))
                    waiting, size = [], 0
            if waiting:
                yield self._batch(lang, words, *_sorted(waiting))
            yield self._batch(lang, words, np.zeros(1, np.int64), np.array([self.words[lang]]))
        self._empty()

    @staticmethod
    def _batch(lang: str, words: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        first, second, third = (words.take(pa.array(phrases >> WORD_BITS * k & WORD)) for k in (2, 1, 0))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), first, second, third, pa.array(counts)],
                                          names=["lang", "first", "second", "third", "count"])


def packed(run: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """A sorted run of digests as one row for each of their leading bits; a digest is repeated up to ``least`` times."""
    digests = np.repeat(run["pair"].to_numpy(), np.minimum(run["count"].to_numpy(), least))
    shares = digests >> SENT_BITS
    starts = np.flatnonzero(np.diff(shares, prepend=-1))
    sent = np.ascontiguousarray(digests.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :SENT_BITS // 8])
    ends = np.append(starts, len(digests)).astype(np.int32) * (SENT_BITS // 8)
    blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(sent)])
    return pa.RecordBatch.from_arrays([pa.array(shares[starts].astype(np.int32)), blocks], names=["share", "digests"])


def frequent(rows: pa.Table, least: int) -> pa.Table:
    """The digests that occur ``least`` times in the packed rows of one share."""
    sent = np.frombuffer(b"".join(rows["digests"].to_pylist()), np.uint8).reshape(-1, SENT_BITS // 8)
    digests, counts = np.unique(np.pad(sent, ((0, 0), (0, 4 - SENT_BITS // 8))).view("<u4"), return_counts=True)
    return pa.table({"pair": digests[counts >= least].astype(np.int64) | rows["share"][0].as_py() << SENT_BITS})


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, first, second, third, count)``: every phrase of up to three words that occurs ``least`` times.

    Shorter phrases have null words at the end; the phrase without any stands
    for all words of its language. Null languages are ``und``, null texts have
    no words.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")

    def runs(batches: Iterator[pa.RecordBatch], counter: Counter) -> Iterator[pa.RecordBatch]:
        texts, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # What is frequent in one language is frequent in all of them together.
                own = texts.setdefault(lang if counter.named else "", [])
                own.append(text.as_buffer().to_pybytes())
                size += len(own[-1]) + 1
                if size > 2 * PART_BYTES:
                    yield from counter.count_all(texts)
                    texts, size = {}, 0
        yield from counter.count_all(texts)
        yield from counter.run()

    def known(pairs: Broadcast | None = None) -> PairFilter:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (packed(run, least) for run in runs(batches, Counter(pairs and pairs.value, named=False)))

        shares = rows.mapInArrow(count, "share int, digests binary").groupBy("share")
        return PairFilter.of(shares.applyInArrow(lambda share: frequent(share, least), "pair bigint"))

    context = docs.sparkSession.sparkContext
    pairs = known()
    every = context.broadcast(pairs | known(context.broadcast(pairs)))
    words = ["lang", "first", "second", "third"]
    named = rows.mapInArrow(lambda batches: runs(batches, Counter(every.value)), " string, ".join(words) + " string, count bigint")
    counts = named.repartition(*words[:3]).groupBy(*words).agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= least) | F.col("first").isNull()).checkpoint()


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 best: int = 2_000, within: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``best`` phrases of two or three words.

    A phrase occurs ``a`` times, at least ``least``. Of its cuts into a first
    part with ``l`` and a rest with ``r`` occurrences the one with the lowest
    score, ``1000000 a a / (l r)`` rounded down, counts; the earliest of
    equals. A phrase is left out if a longer one that contains it occurs at
    least ``within`` percent as often. ``n`` is the number of words in the
    language. Ties in score go to the more frequent phrase, then to the first
    in byte order. Documents are counted as often as they are given; without
    words there are no rows. Other columns are not carried.
    """
    # Every part of a frequent phrase is frequent itself, so nothing else is needed.
    counts = phrase_counts(docs, least, text_col, lang_col)
    words = counts.where("first is null").select("lang", F.col("count").alias("n"))
    pair, rest = F.concat_ws(" ", "first", "second"), F.concat_ws(" ", "second", "third")
    named = counts.where("first is not null").withColumn("phrase", F.concat_ws(" ", pair, "third"))
    phrases = named.where("second is not null").withColumnRenamed("count", "a")

    def part(side: str, name: str) -> DataFrame:
        return named.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))

    early = F.struct(F.lit(1).alias("cut"), F.col("first").alias("left"), rest.alias("right"))
    late = F.struct(F.lit(2).alias("cut"), pair.alias("left"), F.col("third").alias("right"))
    cuts = phrases.select("lang", "phrase", "a", F.inline(F.when(F.col("third").isNull(), F.array(early)).otherwise(F.array(early, late))))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("cast(1000000 * cast(a as decimal(16, 0)) * a as decimal(38, 0)) div (cast(l as decimal(19, 0)) * r)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))
    longer = (phrases.where("third is not null").select("lang", "a", F.explode(F.array(pair, rest)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
    # The best of each share of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))], ["lang"]):
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return own.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
