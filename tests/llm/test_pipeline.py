"""Every pipeline stage on odd rows, and the whole pipeline on a small folder of tables."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, data_dir, odd_documents, no_documents, name, stage):
    for documents in (odd_documents, no_documents):
        kept = stage(spark, documents, f"{data_dir}/sf0.001")
        assert sorted(kept.columns) == sorted(documents.columns)
        rows, given = kept.collect(), documents.count()
        assert len(rows) <= 3 * given
        if name == "sharding":
            assert len(rows) == given
        if name == "near_duplicates" and given:
            assert len(rows) == given - 3  # one text twice, and its row repeated two more times


def test_the_pipeline_drops_what_it_should(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = corpus_pipeline.run(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    bad, good = (set(labels[labels["quality"] == q]["doc_id"]) for q in (0, 1))
    kept = set(found["doc_id"])
    assert len(bad & kept) < 0.2 * len(bad) and len(good & kept) > 0.6 * len(good)
    assert set(found["shard"]) == set(range(16))
