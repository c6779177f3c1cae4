"""The stages in a row over a sample: each works on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.dtypes == docs.dtypes
    ids = {r["doc_id"] for r in left.select("doc_id").collect()}
    assert ids == {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
