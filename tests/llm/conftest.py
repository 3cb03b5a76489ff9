from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a documents table from a list of texts; ids follow their order, extra columns have clashing names."""

    def make(rows, partitions=3, **more):
        data = [(i, x, "en", "src", None if x is None else len(x), i) for i, x in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long, n_words int").repartition(partitions)

    return make
