"""Text quality by a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled texts. Every path from a root to a
node is a rule: a conjunction of bounds on statistics. A lasso logistic model
weighs the rules, most of which drop out, and the rest become one Spark column
expression: scoring a corpus runs no Python and no model code.

Only statistics of the text go in: nothing about language, source or id.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root

#: Labelled texts that a model is fitted on at most, chosen by the hash of their id.
LABELLED_ROWS = 20_000
TREES, DEPTH = 16, 3
LASSO = 0.001

STATISTICS = ("words", "word_length", "upper_share", "sign_share", "shout_share",
              "mark_share", "distinct_share", "echo_share", "line_share")


def text_statistics(text: Column) -> Column:
    """``array<double>`` with the values that ``STATISTICS`` names; null counts as empty.

    Words and characters, then shares: of capitals among characters, of signs
    other than usual punctuation, of exclamation marks per word, of words
    without a letter or digit, of distinct words, of words equal to the one
    before, and of distinct lines.
    """
    text = F.coalesce(text, F.lit(""))
    split = F.filter(F.split(text, r"\s+"), lambda w: w != "")

    def of(words: Column) -> Column:
        chars, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
        lines = F.split(text, "\n")
        return F.array(*(x.cast("double") for x in (
            F.size(words), F.length(text) / n,
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / chars,
            F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s.,;:!?'\"()-]+", "")) / chars,
            (F.length(text) - F.length(F.translate(text, "!", ""))) / n,
            F.size(F.filter(words, lambda w: ~w.rlike(r"[\p{L}\p{N}]"))) / n,
            F.size(F.array_distinct(words)) / n,
            F.size(F.filter(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
                            lambda p: p["a"] == p["b"])) / n,
            F.size(F.array_distinct(lines)) / F.size(lines))))

    # A one-element transform names the words once, so they are split once.
    return F.transform(F.array(split), of)[0]


@dataclass(frozen=True)
class Rules:
    """A fitted ensemble: ``(weight, ((statistic, bound, above), ...))`` per rule, and the intercept."""

    rules: tuple
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Probability of label 1 as one column expression, for empty and null texts too."""
        text = F.col(text) if isinstance(text, str) else text

        def weigh(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for weight, bounds in self.rules:
                total = total + F.when(_holds(stats, bounds), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.transform(F.array(text_statistics(text)), weigh)[0]


def _holds(stats: Column, bounds: tuple) -> Column:
    return reduce(Column.__and__, (stats[i] > bound if above else stats[i] <= bound for i, bound, above in bounds))


def _paths(node, path: tuple = ()) -> list[tuple]:
    """Every path from the root of a fitted tree to a node below it."""
    own = [path] if path else []
    if node.numDescendants() == 0:
        return own
    at, bound = node.split().featureIndex(), node.split().threshold()
    return own + _paths(node.leftChild(), path + ((at, bound, False),)) + _paths(node.rightChild(), path + ((at, bound, True),))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", rows: int = LABELLED_ROWS) -> Rules:
    """Fit on the documents that ``labels`` marks 0 or 1, at most ``rows`` of them.

    With one class only, every text gets that class's share; with no labelled
    text at all, every text scores 1, so that nothing is rejected unseen.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .distinct().orderBy(F.xxhash64("id"), "label").limit(rows))
    # At most ``rows`` ids and labels: sent to the texts, so that no text is shuffled.
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
             .select("label", text_statistics(F.col("text")).alias("stats")).checkpoint())
    share = known.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        odds = 20.0 if share in (None, 1) else -20.0
        return Rules((), odds)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7).fit(
        known.select("label", array_to_vector("stats").alias("features")))
    paths = sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode())})
    held = F.array(*(_holds(F.col("stats"), p).cast("double") for p in paths))
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(
        known.select("label", array_to_vector(held).alias("features")))
    weights = zip(model.coefficients.toArray().tolist(), paths)
    return Rules(tuple((w, p) for w, p in weights if not math.isclose(w, 0, abs_tol=1e-6)), float(model.intercept))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules that never saw the held-out quarter of the labels."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rules = fit_rules(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), rules.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
