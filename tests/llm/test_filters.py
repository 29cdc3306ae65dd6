"""Quality rules and the toxicity chain on held-out rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm.quality import fit_rules, text_statistics
from riskweave.llm.toxicity import fit_chain, fit_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    import random

    from tests.llm.conftest import made_up_text
    rng, rows = random.Random(2), []
    for i in range(600):
        text, quality, toxic = made_up_text(rng, rng.randint(5, 120)), 1, 0
        if i % 5 == 0:  # invented junk
            text, quality = [text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 40), text.replace(" ", " | ")][i % 3], 0
        elif i % 5 == 1:  # invented insults
            text, toxic = f"{text} grumblord{rng.choice(['en', 'est', ''])} {text[:30]} {rng.choice(['fiendwit', 'mudface'])}", 1
        rows.append((i, text, quality, toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").repartition(3)


ODD = [(1, None), (2, ""), (3, "x"), (4, "word " * 30_000), (5, "Ünï ½ \x00"), (None, "no id"), (3, "x")]


def test_rules_hold_on_unseen_rows(labelled, table):
    rules = fit_rules(labelled.select("doc_id", "text"), labelled.where("doc_id < 400").select("doc_id", "quality"))
    got = labelled.where("doc_id >= 400").select("quality", rules.score("text").alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in got]) > 0.97
    odd = table(ODD, "doc_id bigint, text string").select(rules.score("text").alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd)


def test_rules_without_two_classes(labelled, table):
    docs = labelled.select("doc_id", "text")
    none = fit_rules(docs, table([], "doc_id bigint, quality int"))
    bad = fit_rules(docs, table([(0, 0), (5, 0), (7, None)], "doc_id bigint, quality int"))
    assert docs.where(none.score("text") < 0.99).count() == 0
    assert docs.where(bad.score("text") > 0.01).count() == 0


def test_statistics_of_a_small_text(spark):
    got = spark.range(1).select(text_statistics(F.lit("A a a!\nb #\nb #")).alias("s")).first().s
    words, _, upper, sign, shout, mark, distinct, echo, lines = got
    assert (words, upper, sign, shout) == (7, 1 / 14, 2 / 14, 1 / 7)
    assert (mark, distinct, echo, lines) == (2 / 7, 5 / 7, 0, 2 / 3)


def test_toxicity_on_unseen_rows(labelled, table):
    model = fit_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id < 400").select("doc_id", "toxic"))
    got = labelled.where("doc_id >= 400").select("toxic", model.scores("text")["toxic"].alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.toxic for r in got]) > 0.97
    odd = table(ODD, "doc_id bigint, text string").select(model.scores("text")["toxic"].alias("p")).collect()
    assert len(odd) == len(ODD) and all(r.p < 0.5 for r in odd)
    unlabelled = fit_toxicity(labelled.select("doc_id", "text"), table([], "doc_id bigint, toxic int"))
    assert labelled.where(unlabelled.scores("text")["toxic"] > 0.01).count() == 0


def test_later_models_use_earlier_probabilities():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 2, (400, 3)).astype(float)
    first, second = x[:, 0], 1 - x[:, 0]
    chain = fit_chain(x, [first, second], np.arange(400) % 5)
    assert [len(w) for w in chain] == [4, 5] and chain[1][3] < 0
