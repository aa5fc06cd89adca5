"""Adaptive multi-match prefix filtering over the shingle sets within one task.

All sets sort their shingles in the same order, rarest first. If two sets share ``overlap``
shingles, the first k shared shingles come before the last ``overlap - k`` of either set. A probe
can therefore extend the minimum safe prefix by k - 1 shingles and verify only the candidates with
at least k matches. The prefix keeps growing while the expected saving in verification cost exceeds
the cost of scanning the next shingle's posting list.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from brocante.llm.arrays import (
    flatten_list_array,
    sizes_to_row_indices,
    concat_ranges,
    sizes_to_offsets,
)
from brocante.llm.batches import Columns

# Maximum number of matches a probe can require. Indexed prefixes are long enough to support it.
MAX_MATCHES = 12


class PrefixIndex:
    """An inverted index over the prefixes of shingle sets, sorted by ascending ``size``.

    ``shingles`` omits shingles that are unique to one set, which would otherwise sort first.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], threshold: Fraction) -> None:
        table = pa.Table.from_batches(batches)
        self.table = table.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        self._threshold, self._sizes = threshold, self.table["size"].to_numpy()
        self._lengths, hashes = flatten_list_array(self.table["shingles"])
        self._tokens, distinct_hashes = pd.factorize(hashes)
        self._starts, set_indices = sizes_to_offsets(
            self._lengths
        ), sizes_to_row_indices(self._lengths)
        # A set is only ever matched by probes that are at least as large.
        prefix_lengths = (
            self._lengths - self.needed(slice(None), slice(None)) + MAX_MATCHES
        )
        in_prefix = concat_ranges(0, self._lengths) < prefix_lengths[set_indices]
        self._holders = set_indices[in_prefix][np.argsort(self._tokens[in_prefix])]
        self._list_sizes = np.bincount(
            self._tokens[in_prefix], minlength=len(distinct_hashes)
        )
        self._list_starts = sizes_to_offsets(self._list_sizes)
        self._marks = np.zeros(len(distinct_hashes), bool)

    def needed(self, probe: int | slice, others: np.ndarray | slice) -> np.ndarray:
        """Return the minimum overlap that each pair of sets needs to reach the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(
            -numerator
            * (self._sizes[probe] + self._sizes[others])
            // (numerator + denominator)
        )

    def candidates(
        self, probe: int, eligible: np.ndarray | bool = True
    ) -> tuple[np.ndarray, int]:
        """Return earlier sets that pass the filter, most matches first, and the required match count."""
        probe_tokens = self._tokens_of(probe)
        min_overlaps = self.needed(probe, slice(probe))
        eligible = eligible & (
            min_overlaps <= np.minimum(self._lengths[:probe], len(probe_tokens))
        )
        if not eligible.any():
            return np.zeros(0, np.int64), 1
        min_prefix = len(probe_tokens) - min_overlaps[eligible].min() + 1
        matches = self._meetings(probe_tokens[:min_prefix], probe) * eligible
        min_matches = 1
        for position in range(
            min_prefix, min(min_prefix + MAX_MATCHES - 1, len(probe_tokens))
        ):
            scan_cost = self._list_sizes[probe_tokens[position]]
            expected_pruned = np.count_nonzero(matches == min_matches) * (
                1 - scan_cost / len(self._sizes)
            )
            if expected_pruned * len(probe_tokens) <= scan_cost:
                break
            matches += (
                self._meetings(probe_tokens[position : position + 1], probe) * eligible
            )
            min_matches += 1
        candidates = np.flatnonzero(matches >= min_matches)
        return candidates[np.argsort(-matches[candidates], kind="stable")], min_matches

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles that the probe shares with each candidate."""
        probe_tokens = self._tokens_of(probe)
        lengths = self._lengths[candidates]
        self._marks[probe_tokens] = True
        is_shared = self._marks[
            self._tokens[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marks[probe_tokens] = False
        return np.add.reduceat(is_shared, sizes_to_offsets(lengths), dtype=np.int64)

    def _tokens_of(self, set_index: int) -> np.ndarray:
        return self._tokens[self._starts[set_index] :][: self._lengths[set_index]]

    def _meetings(self, tokens: np.ndarray, stop: int) -> np.ndarray:
        postings = self._holders[
            concat_ranges(self._list_starts[tokens], self._list_sizes[tokens])
        ]
        return np.bincount(postings, minlength=stop)[:stop]


def list_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield every pair that reaches the threshold, smaller id first, with its Jaccard similarity."""
    index = PrefixIndex(batches, threshold)
    ids = index.table["doc_id"].to_numpy()
    sizes = index.table["size"].to_numpy()
    for probe in range(1, len(ids)):
        candidates, _ = index.candidates(probe)
        overlaps = index.overlaps(probe, candidates)
        is_similar = overlaps >= index.needed(probe, candidates)
        if is_similar.any():
            candidates = candidates[is_similar]
            overlaps = overlaps[is_similar]
            yield {
                "src": np.minimum(ids[candidates], ids[probe]),
                "dst": np.maximum(ids[candidates], ids[probe]),
                "jaccard": overlaps / (sizes[candidates] + sizes[probe] - overlaps),
            }


def merge_components(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge components with similar sets, yielding edges that link each to its group's smallest id.

    Already connected sets are skipped, so each near duplicate costs about one verification.
    """
    index = PrefixIndex(batches, threshold)
    initial_labels = index.table["component"].to_numpy()
    labels = initial_labels.copy()
    for probe in range(1, len(labels)):
        (pending, _), batch_size = (
            index.candidates(probe, labels[:probe] != labels[probe]),
            1,
        )
        while len(pending):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            matches = candidates[
                index.overlaps(probe, candidates) >= index.needed(probe, candidates)
            ]
            if len(matches):
                merged_labels = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                pending = pending[labels[pending] != labels[probe]]
    if (labels != initial_labels).any():
        yield {
            "src": labels[labels != initial_labels],
            "dst": initial_labels[labels != initial_labels],
        }
