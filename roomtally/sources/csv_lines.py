"""Strict, typed parsing of CSV records stored one per row.

Spark's CSV reader is lenient: it ignores stray quotes, rounds extra decimal places and accepts
several timestamp formats. Partner billing data must be rejected in these cases, not coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType, TimestampType

from roomtally.functions.times import parse_iso_timestamp

# One RFC 4180 field: quoted with inner quotes doubled, or free of quotes, commas and line breaks.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'


def parse_csv_lines(
    lines: DataFrame, schema: StructType, line_col: str = "line"
) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``reject_reason``, which is null for valid lines.

    Fields are not trimmed. Empty fields become null and are valid only in nullable columns.
    Timestamps must be ISO 8601 ending in Z, and decimals must fit their type without rounding.
    """
    # Use a generator so each line is split only once, however many filters reference its fields.
    split_df = lines.withColumn(
        "_fields", F.explode(F.array(_split_record(F.col(line_col))))
    )
    has_expected_fields = F.array_size("_fields").eqNullSafe(len(schema))

    typed_columns = {}
    reason = F.when(~has_expected_fields, f"not a CSV record of {len(schema)} fields")
    for index, column in enumerate(schema):
        raw_value = F.nullif(F.get("_fields", index), F.lit(""))
        typed_columns[column.name] = _cast_field(raw_value, column.dataType)
        if not column.nullable:
            reason = reason.when(raw_value.isNull(), f"{column.name} is empty")
        is_malformed = raw_value.isNotNull() & F.isnull(column.name)
        reason = reason.when(is_malformed, f"{column.name} is malformed")
    return (
        split_df.withColumns(typed_columns)
        .withColumn("reject_reason", reason)
        .drop("_fields")
    )


def _split_record(line: Column) -> Column:
    """Split a line into fields; null if quoting is invalid. Most take the unquoted fast path."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.rlike(r'\A[^"\r\n]*+\z'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.when(value.endswith("Z"), parse_iso_timestamp(value))
    if isinstance(data_type, DecimalType):
        int_pattern = rf"\d{{1,{data_type.precision - data_type.scale}}}"
        frac_pattern = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        return F.when(
            value.rlike(rf"\A-?{int_pattern}{frac_pattern}\z"),
            value.try_cast(data_type),
        )
    return value.try_cast(data_type)
