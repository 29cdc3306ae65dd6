"""Helpers for operators on text and vectors; the texts here are all made up for the tests."""

import random

import pytest


def made_up_text(rng: random.Random, words: int) -> str:
    """Invented prose from a small stock of syllables."""
    syllables = ["ta", "ri", "mo", "len", "shu", "ek", "vor", "pi", "dan", "ost"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def prose(rng):
    return lambda words: made_up_text(rng, words)


@pytest.fixture
def table(spark):
    """A DataFrame from rows and a DDL schema, over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
