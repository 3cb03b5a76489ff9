from __future__ import annotations

import os

import corpus_pipeline
from strata.session import read_table


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes and 0.6 * n < kept.count() <= n
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < n
