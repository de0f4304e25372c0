"""The corpus pipeline on stored documents: each stage's decisions hold, and its columns stay."""

from __future__ import annotations

import os

import pytest
from rows import ODD, documents, words

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = rows.count()
        rows = stage(spark, rows, folder)
        assert rows.schema.names == docs.schema.names, name
        assert [f.dataType for f in rows.schema] == [f.dataType for f in docs.schema], name
        assert 0 < rows.count() <= before, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == rows.count()


@pytest.mark.parametrize("texts", [[], ODD * 2 + [words(200, i) for i in range(40)] + ["@#! " * 30] * 9])
def test_odd_rows_and_columns(spark, tmp_path, texts):
    """NULL, empty and very long texts, copies, no rows at all, and columns whose names stages use themselves."""
    docs = documents(spark, texts).drop("n_chars")
    labels = [(i, int(len(t or "") > 500), 0) for i, t in enumerate(texts, 1)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, stage(spark, rows, str(tmp_path))
        assert rows.columns == docs.columns, name
        assert {r["doc_id"] for r in rows.collect()} <= {r["doc_id"] for r in before.collect()}, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in rows.collect()}
    assert bool(packed.count()) == bool(texts)
