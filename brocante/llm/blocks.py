"""Pack integer columns into compressed binary blocks to avoid shuffling many small rows individually."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import zstandard

from brocante.llm.arrays import find_runs, sizes_to_offsets
from brocante.llm.batches import Columns

BLOCK_SCHEMA = "shard int, size bigint, block binary"

# Sentinel for values that do not fit in three bytes. They are stored in full at the end of the block.
_ESCAPE = (1 << 24) - 1
# Short matches in this data are coincidental, and searching for them slows down compression.
_COMPRESSION_PARAMS = {"min_match": 7, "hash_log": 6}


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns into one block, entropy coding each byte plane separately.

    Non-decreasing columns are delta encoded.
    """
    return _compress_runs(columns, np.array([len(columns[0])]))[0]


def decompress_columns(blocks: Sequence[bytes]) -> np.ndarray:
    """Decompress the blocks and concatenate each column in block order."""
    headers = [np.frombuffer(block, "<i4", 3).tolist() for block in blocks]
    values = np.empty(
        (headers[0][0], sum(num_rows for _, num_rows, _ in headers)), "<i8"
    )
    start = 0
    decompressor = zstandard.ZstdDecompressor()
    for block, (num_columns, num_rows, delta_flags) in zip(blocks, headers):
        data = np.frombuffer(decompressor.decompress(block[12:]), np.uint8)
        planes = data[: 3 * num_columns * num_rows].reshape(num_columns, 3, num_rows)
        codes = planes[:, 2].astype(np.int32)
        for byte in (1, 0):
            codes <<= 8
            codes |= planes[:, byte]
        block_values = values[:, start : start + num_rows]
        start = start + num_rows
        block_values[:] = codes
        block_values[codes == _ESCAPE] = data[planes.size :].view("<i8")
        for column_idx in range(num_columns):
            if delta_flags >> column_idx & 1:
                block_values[column_idx].cumsum(out=block_values[column_idx])
    return values


def compress_by_shard(shards: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Return one compressed `BLOCK_SCHEMA` row per shard, preserving row order within each shard."""
    downcast_shards = shards.astype(np.min_scalar_type(shards.max()))
    order = np.argsort(downcast_shards, kind="stable")
    starts, sizes = find_runs(downcast_shards.take(order))
    blocks = _compress_runs((column.take(order) for column in columns), sizes)
    return {"shard": shards[order[starts]], "size": sizes, "block": blocks}


def _compress_runs(columns: Iterable[np.ndarray], sizes: np.ndarray) -> list[bytes]:
    """Compress each run of rows into a block. Blocks are small, so preprocessing is vectorized across runs."""
    planes, overflow, is_delta = zip(
        *[_split_bytes(column, sizes) for column in columns]
    )
    delta_flags = sum(flag << column_idx for column_idx, flag in enumerate(is_delta))
    headers = np.column_stack(
        [np.full(len(sizes), len(planes)), sizes, delta_flags]
    ).astype("<i4")
    planes = [memoryview(plane) for column in planes for plane in column]
    params = zstandard.ZstdCompressionParameters.from_level(1, **_COMPRESSION_PARAMS)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    blocks = []
    for header, start, size, *run_overflow in zip(
        headers, sizes_to_offsets(sizes).tolist(), sizes.tolist(), *overflow
    ):
        parts = [plane[start : start + size] for plane in planes] + [
            b"".join(run_overflow)
        ]
        stream = compressor.compressobj(sum(map(len, parts)))
        compressed = [
            stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        ]
        blocks.append(b"".join([header.tobytes(), *compressed, stream.flush()]))
    return blocks


def _split_bytes(
    column: np.ndarray, sizes: np.ndarray
) -> tuple[list[np.ndarray], list[bytes], np.ndarray]:
    """Return a column's three byte planes, plus the overflow values and delta-encoding flag of each run."""
    values = column.astype("<i8", copy=False)
    starts = sizes_to_offsets(sizes)
    decreases = np.append(False, values[1:] < values[:-1])
    decreases[starts] = False
    is_delta = ~np.logical_or.reduceat(decreases, starts)
    if is_delta.any():
        previous = np.append(0, values[:-1])
        previous[starts] = 0
        values = values - previous * np.repeat(is_delta, sizes)
    escaped = np.flatnonzero(values.view("<u8") >= _ESCAPE)
    codes = values.astype(np.uint32)
    codes[escaped] = _ESCAPE
    overflow = values[escaped].tobytes()
    offsets = (8 * escaped.searchsorted(np.append(starts, len(values)))).tolist()
    planes = [(codes >> 8 * byte).astype(np.uint8) for byte in range(3)]
    return (
        planes,
        [overflow[start:end] for start, end in zip(offsets, offsets[1:])],
        is_delta,
    )
