"""Groups of equal texts against a plain grouping, over several loads and with a weak digest."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.llm.exact_dedup import document_copies, exact_duplicates

SCHEMA = "doc_id bigint, text string, digest string"


def _groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)


@pytest.fixture
def rows(rng, prose):
    texts = [prose(n) for n in (3, 3, 40, 900)] + ["É", " a", "a", "A", "", None]
    return [(i, rng.choice(texts)) for i in range(300)]


def test_registered_columns(spark, rows, table, tmp_path):
    table([(i, t, "x") for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == _groups(rows)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text)])
def test_later_files_join_the_groups(spark, rows, table, tmp_path, digest):
    options = {"digest": digest} if digest else {}
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    for part in (rows[:100], rows[100:]):
        table([(i, t, "x") for i, t in part], SCHEMA).write.mode("append").parquet(path)
        got = exact_duplicates(spark, path, state, **options).drop("digest").collect()
    # Texts of equal length have the same digest here, but are no copies.
    assert sorted(map(tuple, got)) == [g[:4] for g in _groups(rows)]


def test_repeated_rows_and_null_ids(spark, table, tmp_path):
    path = str(tmp_path / "docs")
    table([(7, "a", ""), (7, "a", ""), (None, "a", ""), (None, "b", ""), (1, "c", "")], SCHEMA).write.parquet(path)
    got = exact_duplicates(spark, path).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == [
        ("1", "1", 1), ("7", "7", 3), ("7", "7", 3), ("None", "7", 3), ("None", "None", 1)]
    assert sum(r.kept for r in got) == 3
    empty = str(tmp_path / "empty")
    table([], SCHEMA).write.parquet(empty)
    assert exact_duplicates(spark, empty).count() == 0
