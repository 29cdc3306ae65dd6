"""The whole pipeline on a small corpus that the test makes up."""

import os

import corpus_pipeline
from riskweave.session import scratch_path


def test_stages_keep_columns_and_clean_documents(spark, prose):
    folder = scratch_path(spark, "corpus")
    docs, labels = [], []
    for i in range(300):
        text = prose(60)
        junk, toxic = i % 6 == 0, i % 6 == 1
        text = text.upper().replace(" ", "!! ") if junk else f"{text} mudface grumblord" if toxic else text
        docs.append((i, text, "en", "made up", len(text)))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(1000 + i, docs[2][1], "en", "copy", 1) for i in range(5)] + [(2000, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    now = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = now.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        assert now.columns == columns, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert {i for i in range(300) if i % 6 > 1} <= kept
    assert not {i for i in range(300) if i % 6 <= 1} & kept and not kept & set(range(1000, 1005))
