"""Five-stage pipeline that turns raw documents into a training mix using ``roomtally.llm``.

Each stage takes a Spark session, the previous stage's output and the input directory. Its result is
materialized as Parquet, so losing an executor means recomputing at most one stage. Every stage
except the last preserves its input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty tables.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.decontamination import drop_contaminated
from roomtally.llm.documents import read_documents
from roomtally.llm.mixing import mix_sources
from roomtally.llm.pii import redact_pii
from roomtally.llm.quality import drop_low_quality
from roomtally.llm.simhash import drop_near_duplicates
from roomtally.session import build_session, materialize
from roomtally.sources.inputs import read_with_file_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate cluster, keeping the lowest document ID."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any ``benchmark`` item."""
    return drop_contaminated(
        docs, read_with_file_schema(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources, targeting the input token count. Return one row per sample."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
