"""Neighborhood size estimation with HyperLogLog sketches (HyperANF, Boldi et al. 2011).

Enumerating the two-hop neighborhoods of a hub's neighbors is quadratic, whereas sending a bounded-size
sketch along each link is linear. Sketches are compressed and sent once per block of neighbors.
Registers are independent, so large graphs are processed one band of registers at a time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.graph.blocks import Block, block_graph
from brocante.scratch import checkpointed
from brocante.session import in_own_session

# 2^10 registers: 1 KB per vertex at most, and a standard error of 3.3%.
PRECISION = 10
# Approximate size of a block's register band, and of the data it receives from any one other block.
BAND_BYTES = 64 * 1024 * 1024

_RANK_BITS = 40
_SKETCH_BATCH_SIZE = 1024


@in_own_session
def estimate_reach(
    links: DataFrame, max_hops: int = 3, precision: int = PRECISION
) -> DataFrame:
    """Return each vertex's ``degree`` and ``reach_<n>``, the estimated vertex count within n hops, including itself."""
    registers = 1 << precision
    column_names = [f"reach_{hops}" for hops in range(2, max_hops + 1)]
    with block_graph(links) as graph:
        if not column_names:
            return checkpointed(graph.vertices.drop("key"))
        num_vertices, num_arcs = graph.vertices.agg(
            F.count("*"), F.zeroifnull(F.sum("degree"))
        ).first()
        band_size = max(
            BAND_BYTES * graph.blocks // max(num_vertices, num_arcs // graph.blocks, 1),
            1,
        )
        hashes = checkpointed(graph.state_of(F.xxhash64("id")))
        stats = []
        for start in range(0, registers, band_size):
            sketches = graph.mapped(
                hashes,
                partial(
                    _init_sketches,
                    precision,
                    range(start, min(start + band_size, registers)),
                ),
            )
            sketches = graph.step(sketches, _merge_neighbor_sketches)
            for hop_index in range(len(column_names)):
                sketches = graph.step(sketches, _merge_neighbor_sketches)
                stats.append(
                    checkpointed(
                        graph.mapped(
                            sketches,
                            partial(
                                _compute_register_stats, hop_index, len(column_names)
                            ),
                        )
                    )
                )
        reach = graph.rows(
            graph.mapped(
                graph.summed(stats), partial(_estimate_cardinalities, registers)
            ),
            *column_names,
        )
    lower_bound = F.col("degree") + 1
    for name in column_names:
        reach = reach.withColumn(
            name, F.greatest(F.round(name).cast("bigint"), lower_bound)
        )
        lower_bound = F.col(name)
    return reach


def _init_sketches(precision: int, band: range, hashes: np.ndarray) -> np.ndarray:
    """Initialize one register band of each vertex's sketch, containing only that vertex."""
    register_indices = (hashes & ((1 << precision) - 1)) - band.start
    ranks = (
        _RANK_BITS
        + 1
        - np.frexp(hashes.view(np.uint64) >> np.uint64(64 - _RANK_BITS))[1]
    )
    in_band = (register_indices >= 0) & (register_indices < len(band))
    sketches = np.zeros((len(hashes), len(band)), np.uint8)
    sketches[in_band, register_indices[in_band]] = ranks[in_band]
    return sketches


def _merge_neighbor_sketches(block: Block) -> np.ndarray:
    """Merge each vertex's sketch with its neighbors', using a tree reduction so that hubs need few passes."""
    merged = block.values.copy()
    for tile in block.tiles:
        sketches = tile.received
        remaining = np.arange(len(tile.received))
        stride = 1
        run_offsets = remaining - np.repeat(tile.starts, tile.sizes)
        while len(remaining) > len(tile.starts):
            is_right = run_offsets[remaining] & stride > 0
            right_rows = remaining[is_right]
            sketches[right_rows - stride] = np.maximum(
                sketches.take(right_rows - stride, 0), sketches.take(right_rows, 0)
            )
            remaining = remaining[~is_right]
            stride = 2 * stride
        merged[tile.members] = np.maximum(
            merged.take(tile.members, 0), sketches.take(tile.starts, 0)
        )
    return merged


def _compute_register_stats(
    place: int, places: int, sketches: np.ndarray
) -> np.ndarray:
    """Compute each sketch's empty register count and sum of 2^-register.

    The result has ``places`` slots, one per hop distance. Only the slot at index ``place`` is filled.
    """
    stats = np.zeros((2, places, len(sketches)))
    weights = 0.5 ** np.arange(_RANK_BITS + 2)
    for start in range(0, len(sketches), _SKETCH_BATCH_SIZE):
        batch = slice(start, start + _SKETCH_BATCH_SIZE)
        stats[:, place, batch] = (sketches[batch] == 0).sum(axis=1), weights.take(
            sketches[batch]
        ).sum(axis=1)
    return stats


def _estimate_cardinalities(registers: int, tallies: np.ndarray) -> np.ndarray:
    """Apply the cardinality estimator of Ertl (2017), which needs no separate small-range correction."""
    num_empty, denominator = tallies
    empty_ratio = num_empty / registers
    for power in range(registers.bit_length() + 6):
        empty_ratio = empty_ratio * empty_ratio
        denominator = denominator + registers * empty_ratio * 2.0**power
    return registers**2 / (2 * np.log(2) * denominator)
