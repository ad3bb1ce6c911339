"""Apply NumPy functions to text in size-bounded chunks.

Spark limits Arrow batches by row count and to tens of megabytes. Per-word and per-character arrays
use many times more memory than the source text, so tasks process smaller chunks. Documents are never
split: one that exceeds the chunk size produces an oversized chunk.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally.llm.arrays import find_run_offsets

CHUNK_BYTES = 2 << 20

# A task flushes its partial counts to Spark when it has more than this many distinct keys.
_TALLY_ROWS = 500_000

Columns = Mapping[str, Any]


def encode_utf8(text: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Split batches into ``(texts, *extra_cols)`` chunks. The first column must hold the text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy()
        offsets = find_run_offsets(np.cumsum(sizes) // CHUNK_BYTES).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            texts, *extra_cols = batch[start:stop].columns
            yield texts.to_pylist(), *extra_cols


def apply_text_udf(
    func: Callable[..., Columns], ddl: str, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF returning a struct with schema ``ddl``.

    Only the UDF arguments are sent to Python. All other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(index) for index in range(len(columns))]
        )
        results = [
            _to_record_batch(func(*chunk), schema)
            for chunk in iter_text_chunks([batch])
        ]
        return pa.concat_batches(results).to_struct_array()

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in downstream filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        encode_utf8(), *extra_cols
    )


def flat_map_texts(
    docs: DataFrame, func: Callable[..., Columns], ddl: str, *extra_cols: Column | str
) -> DataFrame:
    """Apply ``func(texts, *extra_cols)`` to each chunk, producing zero or more rows per chunk."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(func(*chunk), schema)
            for chunk in iter_text_chunks(batches)
        )

    return docs.select(encode_utf8().alias("text"), *extra_cols).mapInArrow(apply, ddl)


def aggregate_text_counts(
    docs: DataFrame,
    func: Callable[..., Columns],
    key_ddl: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Sum ``n`` by key, where ``func(texts, *extra_cols)`` returns the keys and their counts ``n``.

    Map-side aggregation means a frequent key is shuffled only once per task or flush.
    """
    ddl = f"{key_ddl}, n bigint"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    keys = schema.names[:-1]

    def sum_by_key(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer, schema).group_by(
            keys, use_threads=False
        )
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns(schema.names)
            .to_batches(1 << 16)
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for chunk in iter_text_chunks(batches):
            buffer.append(_to_record_batch(func(*chunk), schema))
            if sum(map(len, buffer)) > 2 * _TALLY_ROWS:
                buffer = sum_by_key(buffer)
                if sum(map(len, buffer)) > _TALLY_ROWS:
                    yield from buffer
                    buffer = []
        yield from sum_by_key(buffer)

    partial_counts_df = docs.select(
        encode_utf8().alias("text"), *extra_cols
    ).mapInArrow(apply, ddl)
    return partial_counts_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, map(columns.__getitem__, schema.names))
    ]
    return pa.record_batch(arrays, schema=schema)
