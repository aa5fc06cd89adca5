"""Block-partitioned graph representation for iterative message-passing algorithms.

Vertices are hash-partitioned into blocks by id. The edges between two blocks form a tile, which both
blocks store with the same vertex order. Each step therefore shuffles only value arrays, without ids,
and sends a vertex's value once per neighboring block. The cached tiles are not reshuffled.

A *state* is a DataFrame with one row per block, whose ``values`` hold an array of its vertex values.
"""

from __future__ import annotations

import itertools
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.graph.links import (
    to_bidirectional,
    get_num_partitions,
    planned_for,
    get_vertex_degrees,
)
from brocante.operators.joins import union_by_name
from brocante.scratch import checkpointed, passing_tables
from brocante.session import shuffle_cleanup

# Each edge takes 8 to 24 bytes in the tiles.
MAX_LINKS_PER_BLOCK = 8_000_000
# Each step squares the size estimate that a checkpoint inherits; writing a table resets it.
STEPS_PER_TABLE = 8

_TILE_SCHEMA = "block int, other int, members binary, starts binary, senders binary, degrees binary, keys binary"
_STATE_SCHEMA = "block int, values binary, figures array<double>"

ArrayTransform = Callable[[np.ndarray], np.ndarray]


class Tile(NamedTuple):
    """Messages ``received`` from one block, grouped by target vertex (``members``) at offsets ``starts``."""

    members: np.ndarray
    starts: np.ndarray
    received: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Number of messages received by each member."""
        return np.diff(self.starts, append=len(self.received))


class Block(NamedTuple):
    """A block's data during one step. Its ``tiles`` are deserialized lazily and can be iterated only once."""

    values: np.ndarray
    degrees: np.ndarray
    tiles: Iterator[Tile]

    def neighbor_sums(self) -> np.ndarray:
        """Sum the messages that each vertex received from its neighbors."""
        sums = np.zeros(len(self.degrees), self.values.dtype)
        for tile in self.tiles:
            sums[tile.members] += np.add.reduceat(tile.received, tile.starts)
        return sums


@dataclass(frozen=True)
class BlockGraph:
    """A graph held as cached ``tiles`` and materialized ``vertices`` (``id``, ``degree``, ``key``).

    ``blocks`` is the block count. ``keepers`` yields the function that materializes each step's result.
    """

    tiles: DataFrame
    vertices: DataFrame
    blocks: int
    keepers: Iterator[Callable[[DataFrame], DataFrame]]

    def state_of(self, *values: Column, vertices: DataFrame | None = None) -> DataFrame:
        """Build a state from columns of `vertices` or a DataFrame extending it. Multiple columns are stacked."""

        def build_block_state(rows: pa.Table) -> pa.Table:
            columns = [column.to_numpy() for column in rows.sort_by("key").columns[2:]]
            return _build_state_row(
                rows["block"][0], np.stack(columns) if len(columns) > 1 else columns[0]
            )

        value_cols = [
            value.alias(f"value_{index}") for index, value in enumerate(values)
        ]
        df = (vertices or self.vertices).select(
            _block_id("key", self.blocks).alias("block"), "key", *value_cols
        )
        return (
            self._dealt(df)
            .groupBy("block")
            .applyInArrow(build_block_state, _STATE_SCHEMA)
        )

    def mapped(self, state: DataFrame, change: ArrayTransform) -> DataFrame:
        """Apply ``change`` to each block's values without a shuffle."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, values in zip(batch["block"], batch["values"]):
                    yield from _build_state_row(
                        block, change(_unpack(values))
                    ).to_batches()

        return state.mapInArrow(transform_partition, _STATE_SCHEMA)

    def summed(self, states: Sequence[DataFrame]) -> DataFrame:
        """Return the element-wise sum of the given states."""

        def sum_block_values(rows: pa.Table) -> pa.Table:
            return _build_state_row(rows["block"][0], sum(map(_unpack, rows["values"])))

        return (
            self._dealt(union_by_name(*states))
            .groupBy("block")
            .applyInArrow(sum_block_values, _STATE_SCHEMA)
        )

    def step(
        self,
        state: DataFrame,
        update: Callable[[Block], np.ndarray],
        outgoing: ArrayTransform = np.asarray,
        report: Callable[[Block, np.ndarray], Sequence[float]] | None = None,
    ) -> DataFrame:
        """Run one superstep: send ``outgoing(values)`` along all edges, apply ``update`` and materialize the result.

        ``report`` takes a block and its new values, and returns the metrics (``figures``) that `totals` sums.
        """

        def send_messages(tiles: pa.Table, block_state: pa.Table) -> pa.Table:
            values = outgoing(_unpack(block_state["values"][0]))
            payloads = pa.array(
                [
                    _serialize_array(values.take(_numbers(cell), axis=0))
                    for cell in tiles["members"]
                ],
                pa.binary(),
            )
            return pa.table(
                {"block": tiles["other"], "other": tiles["block"], "values": payloads}
            )

        def apply_messages(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            src_blocks = tiles["other"].to_pylist()
            payloads = dict(zip(messages["other"].to_pylist(), messages["values"]))
            local_row = src_blocks.index(tiles["block"][0].as_py())
            local_values = _unpack(tiles["own"][local_row])

            def deserialize_tile(row: int) -> Tile:
                members, starts, senders = (
                    _numbers(tiles[name][row])
                    for name in ("members", "starts", "senders")
                )
                incoming = (
                    outgoing(local_values).take(members, axis=0)
                    if row == local_row
                    else _unpack(payloads[src_blocks[row]])
                )
                return Tile(members, starts, incoming.take(senders, axis=0))

            block = Block(
                local_values,
                _numbers(tiles["degrees"][local_row]),
                map(deserialize_tile, np.argsort(src_blocks)),
            )
            values = update(block)
            return _build_state_row(
                tiles["block"][0], values, report(block, values) if report else ()
            )

        # Filter nulls up front, or the join would infer its own filter and the two branches could not reuse one shuffle.
        state = self._dealt(
            state.select("block", "values").filter(F.col("block").isNotNull())
        )
        is_local = F.col("block") == F.col("other")
        routes = self.tiles.filter(~is_local).select("block", "other", "members")
        messages = _cogroup_by_block(
            routes, state, send_messages, "block int, other int, values binary"
        )
        tiles = self.tiles.join(
            state.toDF("home", "own"),
            (F.col("block") == F.col("home")) & is_local,
            "left",
        )
        return next(self.keepers)(
            _cogroup_by_block(
                tiles.drop("keys", "home"),
                self._dealt(messages),
                apply_messages,
                _STATE_SCHEMA,
            )
        )

    def totals(self, state: DataFrame, size: int) -> np.ndarray:
        """Sum a step's reported metrics across all blocks into an array of length ``size``."""
        totals = np.zeros(size)
        sums = (
            state.select(F.posexplode("figures"))
            .filter("col != 0")
            .groupBy("pos")
            .sum("col")
            .toArrow()
        )
        totals[sums[0].to_numpy()] = sums[1].to_numpy()
        return totals

    def rows(self, state: DataFrame, *names: str) -> DataFrame:
        """Return one checkpointed row per vertex: ``id``, ``degree`` and its values as the double columns ``names``."""

        def explode_block(tiles: pa.Table, block_state: pa.Table) -> pa.Table:
            keys = _numbers(tiles["keys"].drop_null()[0], np.int64)
            values = np.atleast_2d(_unpack(block_state["values"][0])).astype(np.float64)
            return pa.table({"key": keys, **dict(zip(names, values))})

        schema = ", ".join(["key bigint", *[f"{name} double" for name in names]])
        values_df = _cogroup_by_block(
            self.tiles.select("block", "keys"),
            self._dealt(state),
            explode_block,
            schema,
        )
        return checkpointed(self.vertices.join(values_df, "key").drop("key"))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.blocks, "block")


@contextmanager
def block_graph(links: DataFrame) -> Iterator[BlockGraph]:
    """Cache edges from `to_undirected` as a `BlockGraph` until the context exits.

    If an executor is lost, its partitions are recomputed from tables on shared storage.
    """
    spark = links.sparkSession
    with shuffle_cleanup(spark), passing_tables(spark) as materialize:
        links = materialize(links)
        with planned_for(links) as num_links:
            blocks, cores = (
                get_num_partitions(spark, num_links, MAX_LINKS_PER_BLOCK),
                spark.sparkContext.defaultParallelism,
            )
            if blocks > cores:
                # Blocks are evenly sized, so rounding up to a multiple of the core count leaves no core idle.
                blocks = math.ceil(blocks / cores) * cores
            vertices = materialize(get_vertex_degrees(links))
            seed = next(
                seed
                for seed in itertools.count()
                if _is_unique_key(vertices, _key("id", seed))
            )
            tiles = (
                to_bidirectional(links)
                .select(
                    _key("id", seed).alias("key"),
                    _key("neighbor", seed).alias("neighbor"),
                )
                .repartitionById(blocks, _block_id("key", blocks))
                .mapInArrow(partial(_build_tiles, blocks), _TILE_SCHEMA)
                .repartitionById(blocks, "block")
                .sortWithinPartitions("block")
                .persist()
            )
            materializers = itertools.cycle(
                [*[checkpointed] * (STEPS_PER_TABLE - 1), materialize]
            )
            try:
                tiles.count()
                yield BlockGraph(
                    tiles,
                    vertices.withColumn("key", _key("id", seed)),
                    blocks,
                    materializers,
                )
            finally:
                tiles.unpersist()


def _cogroup_by_block(
    tiles: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        tiles.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(func, schema)
    )


def _key(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), name)


def _is_unique_key(vertices: DataFrame, key: Column) -> bool:
    return vertices.groupBy(key).count().filter(F.col("count") > 1).count() == 0


def _block_id(key: str, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _build_tiles(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one block's tiles from its directed edges. The diagonal tile also stores vertex keys and degrees."""
    edges_by_block: dict[int, list[np.ndarray]] = defaultdict(list)
    for batch in batches:
        pairs = np.stack([column.to_numpy() for column in batch.columns])
        pairs = pairs.take(np.argsort(pairs[1] % blocks), axis=1)
        for chunk in np.split(pairs, _find_run_starts(pairs[1] % blocks), axis=1)[1:]:
            edges_by_block[int(chunk[1, 0] % blocks)].append(chunk.copy())
    if not edges_by_block:
        return
    keys = np.concatenate(
        [chunk[0] for chunks in edges_by_block.values() for chunk in chunks]
    )
    keys.sort()
    keys = keys[_find_run_starts(keys)]
    block = int(keys[0] % blocks)
    degrees = np.zeros(len(keys), np.int32)
    for other in [*edges_by_block.keys() - {block}, block]:
        pairs = np.concatenate(
            edges_by_block.pop(other, [np.empty((2, 0), np.int64)]), axis=1
        )
        pairs = pairs[:, pairs[0] != pairs[1]]
        local_keys, neighbor_keys = pairs[:, np.lexsort(pairs[::-1])]
        starts = _find_run_starts(local_keys)
        members = np.searchsorted(keys, local_keys[starts])
        degrees[members] += np.diff(starts, append=len(local_keys))
        indexes = {
            "members": members,
            "starts": starts,
            "senders": np.unique(neighbor_keys, return_inverse=True)[1],
        }
        vertex_data = {"degrees": degrees, "keys": keys}
        yield pa.record_batch(
            {
                "block": pa.array([block], pa.int32()),
                "other": pa.array([other], pa.int32()),
            }
            | {name: [arr.astype(np.int32).tobytes()] for name, arr in indexes.items()}
            | {
                name: pa.array([arr.tobytes() if other == block else None], pa.binary())
                for name, arr in vertex_data.items()
            }
        )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]
    )


def _build_state_row(
    block: pa.Scalar, values: np.ndarray, figures: Sequence[float] = ()
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array([block.as_py()], pa.int32()),
            "values": [_serialize_array(values)],
            "figures": pa.array(
                [np.asarray(figures, np.float64)], pa.list_(pa.float64())
            ),
        }
    )


def _numbers(cell: pa.BinaryScalar, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), kind)


def _serialize_array(values: np.ndarray) -> bytes:
    """Serialize an array with a dtype and shape header, grouping bytes by significance for better compression."""
    header = json.dumps([values.dtype.str, values.shape]).encode()
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return (
        bytes([len(header)]) + header + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def _unpack(cell: pa.BinaryScalar) -> np.ndarray:
    buffer = cell.as_buffer()
    dtype, shape = json.loads(buffer[1 : 1 + buffer[0]].to_pybytes())
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(buffer[1 + buffer[0] :], itemsize * math.prod(shape), "zstd"),
        np.uint8,
    )
    return (
        np.stack(byte_planes.reshape(itemsize, -1), axis=1).view(dtype).reshape(shape)
    )
