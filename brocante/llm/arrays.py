"""NumPy helpers for ragged arrays, stored as variable-length rows concatenated into a flat array."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.view(np.uint64) + _GOLDEN
    bits ^= bits >> np.uint64(30)
    bits *= _FIRST
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Hash integer columns into one 64-bit key per row. A single column is returned unchanged."""
    keys = columns[0]
    for column in columns[1:]:
        keys = hash_int64(keys) + column
    return keys


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, given the row sizes."""
    return np.cumsum(sizes) - sizes


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes_to_offsets(sizes), sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def tally(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row id, hash) pairs and their counts. Sorted ``row_ids`` stay sorted."""
    order = np.argsort(hash_rows(row_ids, hashes))
    starts, run_lengths = find_runs(row_ids[order], hashes[order])
    counts = np.zeros(len(order), np.int64)
    counts[order[starts]] = run_lengths
    unique_indices = np.flatnonzero(counts)
    return row_ids[unique_indices], hashes[unique_indices], counts[unique_indices]


def build_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from list sizes and flattened values."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list sizes and flattened values of an Arrow list array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()


class IntHashTable:
    """A hash table from unique integer keys to numeric values, with vectorised lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        self._index = pd.Index(keys)
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(keys)]


class IntIndexer:
    """Maps 64-bit keys to dense zero-based ids in order of first occurrence. Unknown keys map to -1.

    ``firsts`` holds the index of each id's first occurrence. Each table slot is assigned to the first key
    that hashes to it, and colliding keys move to a smaller overflow table, so every step is vectorised.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, self._tables = keys, []
        indices = np.arange(len(keys), dtype=np.int32)
        self._first_places = self._enter(keys, indices)
        self.firsts = np.flatnonzero(self._first_places == indices)
        self._numbers = np.full(len(keys) + 1, -1)
        self._numbers[self.firsts] = indices[: len(self.firsts)]

    @property
    def numbers(self) -> np.ndarray:
        """The id of each key passed to the constructor."""
        return self._numbers.take(self._first_places)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._numbers.take(self._find(keys, 0))

    def _enter(self, keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Insert the keys located at ``indices`` into new tables and return each key's first index."""
        if not len(keys):
            return indices
        table = np.full(2 << len(keys).bit_length(), len(self._keys), np.int32)
        self._tables.append(table)
        slots = self._slots(keys, len(self._tables) - 1)
        np.minimum.at(table, slots, indices)
        first_indices = table.take(slots)
        collisions = np.flatnonzero(self._keys.take(first_indices) != keys)
        first_indices[collisions] = self._enter(
            keys.take(collisions), indices.take(collisions)
        )
        return first_indices

    def _find(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Return the index of each key's first occurrence, or ``len(self._keys)`` for unknown keys."""
        if level == len(self._tables) or not len(keys):
            return np.full(len(keys), len(self._keys))
        indices = self._tables[level].take(self._slots(keys, level))
        collisions = np.flatnonzero(
            (self._keys.take(indices, mode="clip") != keys)
            & (indices < len(self._keys))
        )
        indices[collisions] = self._find(keys.take(collisions), level + 1)
        return indices

    def _slots(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = keys.view(np.uint64) * np.uint64(pow(int(_GOLDEN), level + 1, 1 << 64))
        bits >>= np.uint64(65 - len(self._tables[level]).bit_length())
        return bits.view(np.int64)
