"""Corpus table loading and helpers shared by all document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.sources.inputs import read_with_file_schema

_SURROGATE_ID_OFFSET = 1 << 62


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it would use at most half the cores."""
    docs = read_with_file_schema(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return docs.repartition(cores) if docs.rdd.getNumPartitions() <= cores / 2 else docs


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_id() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate id of at least 2**62 hashed from the text."""
    surrogate_id = (
        F.pmod(F.xxhash64("text"), F.lit(_SURROGATE_ID_OFFSET)) + _SURROGATE_ID_OFFSET
    )
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any of the same name."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
