"""Helpers for running vectorised code on DataFrames in bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brocante.llm.arrays import find_runs
from brocante.session import default_settings

Columns = Mapping[str, Any]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

# Target size of a chunk of texts. A single text is never split, even if it is larger.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which also caps the number of rows per chunk.
_ROW_BYTES = 512
# A batch is copied several times before it reaches a task, mostly in off-heap memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply `SMALL_BATCH_CONF`, unless the session already sets a batch size."""
    return default_settings(spark, SMALL_BATCH_CONF)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def apply_text_udf(
    transform: Callable[[pa.Array], Columns], schema: str, column_name: str = "text"
) -> Column:
    """Apply ``transform`` to a sanitized text column as an Arrow UDF, returning one struct per row."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            transform(texts.slice(*chunk_range))
            for chunk_range in _iter_chunk_ranges(texts, CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _to_record_batches(results, arrow_schema)
            ]
        )

    return F.arrow_udf(apply, schema)(sanitize_text(column_name))


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from _to_record_batches(transform(batches), arrow_schema)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    *extra_columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_batches`, but on small chunks of the `sanitize_text` output and ``extra_columns``."""

    def rechunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for chunk_range in _iter_chunk_ranges(batch["text"], CHUNK_BYTES // 2):
                buffer.append(batch.slice(*chunk_range))
                buffered_bytes += buffer[-1]["text"].nbytes + _ROW_BYTES * len(
                    buffer[-1]
                )
                if buffered_bytes >= chunk_bytes:
                    chunk = pa.concat_batches(buffer)
                    buffer = []
                    buffered_bytes = 0
                    yield chunk
        if buffer:
            yield pa.concat_batches(buffer)

    text_df = df.select(sanitize_text().alias("text"), *extra_columns)
    return map_batches(text_df, lambda batches: transform(rechunk(batches)), schema)


def map_groups(
    df: DataFrame, group_columns: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to each group, streaming the group's Arrow batches one at a time."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(transform(batches), arrow_schema)

    return df.groupBy(*group_columns).applyInArrow(apply, schema)


def release_memory() -> None:
    """Release unused memory to the OS, since reused workers would otherwise stay at their peak usage."""
    # Arrow trims only the active pool, and NumPy allocates from the system pool.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over batches row by row. Intended for tables where each row holds an entire tile or shard."""
    return (row for batch in batches for row in batch.to_struct_array())


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over ``texts`` in order, in chunks of roughly `CHUNK_BYTES`."""
    return (
        texts.slice(*chunk_range)
        for chunk_range in _iter_chunk_ranges(texts, CHUNK_BYTES)
    )


def _iter_chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return the (offset, length) of each chunk of ``texts``."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return zip(*find_runs(np.cumsum(row_sizes) // chunk_bytes))


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
