"""Toxicity by a classifier chain over telling words.

Categories are predicted one after the other by logistic models; each later
model also gets the probabilities of the earlier ones. In training those are
out-of-fold predictions, so later models learn from probabilities as unsure
as they will be on new texts.

The labels tell toxic texts apart but not how toxic they are, so two
categories are derived from them: ``sustained`` abuse holds at least as many
telling terms as the median toxic text, ``passing`` abuse fewer. They come first in
the chain and the verdict, ``toxic``, last.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root

#: Labelled texts that a model is fitted on at most, chosen by the hash of their id.
LABELLED_ROWS = 12_000
#: Telling terms that the models look at, and toxic texts that a term must occur in.
TERMS, LEAST_TEXTS = 200, 4
FOLDS = 5
#: Lengths of the word beginnings that count as terms, for words that take many endings.
BEGINNINGS = (4, 6)
CATEGORIES = ("sustained", "passing", "toxic")

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str) -> set[str]:
    """The distinct lower-cased words of a text and their beginnings, marked with ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a ridge logistic model by Newton's method; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_chain(x: np.ndarray, categories: list[np.ndarray], folds: np.ndarray) -> list[np.ndarray]:
    """One weight vector per category; model j sees ``x`` and the j probabilities before it."""
    chain = []
    for y in categories:
        chain.append(_logistic(x, y))
        unseen = np.empty(len(x))
        for fold in np.unique(folds):
            out = folds == fold
            # A lone fold has nothing else to learn from.
            unseen[out] = _predict(_logistic(x[~out], y[~out]) if not out.all() else chain[-1], x[out])
        x = np.hstack([x, unseen[:, None]])
    return chain


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: telling term -> its place, and the weights of each category's model."""

    vocabulary: dict[str, int]
    chain: list[np.ndarray]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities, one row per text and one column per category."""
        x = np.zeros((len(texts), len(self.vocabulary)))
        for row, text in zip(x, texts):
            row[[self.vocabulary[t] for t in self.vocabulary.keys() & terms(text)]] = 1
        for w in self.chain:
            x = np.hstack([x, _predict(w, x)[:, None]])
        return x[:, len(self.vocabulary):]

    def scores(self, text: Column | str) -> Column:
        """``struct`` with a probability per category; null and empty texts get that of a text without terms."""
        @F.arrow_udf("struct<" + ",".join(f"{c}:double" for c in CATEGORIES) + ">")
        def score(texts: pa.Array) -> pa.Array:
            found = [self.predict([t.as_py() or "" for t in texts[i:i + 512]]) for i in range(0, len(texts), 512)]
            rows = np.vstack(found) if found else np.zeros((0, len(CATEGORIES)))
            return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=list(CATEGORIES))

        return score(F.col(text) if isinstance(text, str) else text)


def _terms_of(text: Column | str) -> Column:
    @F.arrow_udf("array<string>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms(t.as_py() or "")) for t in texts], pa.list_(pa.string()))

    return compute(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows: int = LABELLED_ROWS) -> ToxicityChain:
    """Fit on the documents that ``labels`` marks 0 or 1, at most ``rows`` of them.

    Spark counts in how many toxic and other texts each term occurs; the
    ``TERMS`` most telling ones and which texts hold them go to the driver.
    Without toxic texts among the labelled ones every score is close to 0.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .distinct().orderBy(F.xxhash64("id"), "label").limit(rows))
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
             .select(F.xxhash64("id").alias("order"), "label", _terms_of("text").alias("terms")).checkpoint())
    toxic, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not toxic:
        return ToxicityChain({}, [np.array([0.0] * i + [-20.0]) for i in range(len(CATEGORIES))])
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (total - toxic + 1))
    telling = (known.select("label", F.explode("terms").alias("term"))
               .groupBy("term").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
               .where(F.col("bad") >= LEAST_TEXTS).where(odds > 1)
               .orderBy((F.col("bad") * odds).desc(), "term").limit(TERMS).collect())
    vocabulary = {r.term: i for i, r in enumerate(telling)}
    held = F.array_intersect("terms", F.lit(list(vocabulary)).cast("array<string>"))
    data = known.select("order", "label", held.alias("held")).orderBy("order", "label").collect()
    x, y = np.zeros((len(data), len(vocabulary))), np.array([r.label for r in data], float)
    for row, r in zip(x, data):
        row[[vocabulary[t] for t in r.held]] = 1
    hits = x.sum(axis=1)
    sustained = y * (hits >= np.median(hits[y == 1]))
    folds = np.array([r.order for r in data]) % FOLDS
    return ToxicityChain(vocabulary, fit_chain(x, [sustained, y - sustained, y], folds))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probability of each category, and whether it counts as toxic (0.5 or more)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    model = fit_toxicity(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    return (docs.select("doc_id", model.scores("text").alias("scores")).select("doc_id", "scores.*")
            .withColumn("predicted", (F.col("toxic") >= 0.5).cast("int")))
