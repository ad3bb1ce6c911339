from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import sample_dir, read_records


@pytest.fixture(scope="session")
def corpus_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample corpus plus two copies of each edge-case text with null metadata columns."""
    docs, benchmark, labels = (
        [tuple(record.values()) for record in read_records(sample_dir("sf0.01"), table)]
        for table in ("documents", "benchmark", "labels")
    )
    docs += [
        (5000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    benchmark += [(900, None), (901, "..."), (1000, "one, TWO"), (1001, "漢字")]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs, benchmark, labels
    )
