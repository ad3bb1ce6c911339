"""Look up tables and views by name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.text import quoted


def tables_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the matching tables and views, keyed by ``schema.table`` and sorted by name.

    Patterns use case-insensitive SQL ``ILIKE`` syntax: ``%`` matches any string and ``_`` any
    single character. Tables whose name matches ``exclude`` are skipped.
    """
    table_name = F.col("tableName")
    is_match = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~F.col("isTemporary")
    )
    schemas = spark.sql("SHOW SCHEMAS").filter(F.col("namespace").ilike(schema_pattern))
    matches = sorted(
        (schema, table.tableName)
        for (schema,) in schemas.collect()
        for table in spark.sql(f"SHOW TABLES IN {schema}").filter(is_match).collect()
    )
    return {
        f"{schema}.{table}": spark.table(f"{schema}.{quoted(table)}")
        for schema, table in matches
    }


def tables_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views whose names start with ``prefix``; see ``tables_by_pattern``."""
    return tables_by_pattern(spark, schema, f"{prefix}%", exclude)
