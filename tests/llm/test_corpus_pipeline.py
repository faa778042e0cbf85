"""The pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_columns_and_takes_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("source", "score")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        kept = docs.count()
        assert docs.columns == columns and 0 < kept < n, name
        n = kept


def test_run_returns_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(r.n_tokens == len(r.tokens) for r in rows)


def test_contaminated_documents_go_with_or_without_an_id(spark, odd):
    item = next(r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 12)
    docs = spark.createDataFrame([(1, f"so {item}"), (None, f"and {item}"), (None, "clean"), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, odd).collect()
    assert sorted(str(r.text) for r in kept) == ["None", "clean"]
