"""Exact near-duplicate search over embeddings, prefiltered with int8-quantized tile products.

A unit vector ``u`` is stored as ``scale * codes``, with integer codes from -127 to 127, along with
the norm ``e`` of its quantization error. By Cauchy-Schwarz, the dot product of two quantized
vectors is within ``e1 + e2 + e1 * e2`` of their cosine similarity. Only quantized vectors are
shuffled to every tile pair. Full vectors are joined to the tile pairs with candidates that may
reach the threshold, and only those candidates are recomputed in double precision. Tasks return
counts and connected components, never individual vector pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.graph.components import connected_components
from brocante.graph.links import to_undirected
from brocante.llm.batches import Columns, iter_rows, map_batches
from brocante.operators.joins import salted_join
from brocante.scratch import materialize_to_parquet
from brocante.session import get_shuffle_partitions

MAX_QUANTIZED_VALUE = 127
# Allows for single-precision rounding when scaling a dot product and adding its error bound.
_ROUNDING_TOLERANCE = 1e-5
# Batch size for verifying candidates, measured in vector components.
_COMPONENTS_PER_BATCH = 1 << 20

_TILE_SCHEMA = (
    "block string, tiles bigint, tile bigint, ids array<bigint>, copies array<bigint>, "
    "vectors array<double>, codes array<tinyint>, scales array<float>, errors array<float>"
)


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Each row gets ``n_links`` (the number of other rows it links to), ``component_id`` (the lowest
    ``vec_id`` in its connected component) and ``kept`` (whether that ID is its own). A row has no
    links if its ID or label is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different dimensions never link. Duplicate rows link to each other,
    different vectors with the same ID have their links combined, and other columns are ignored.

    Identical vectors are deduplicated before comparison. Cost is quadratic in the number of distinct
    vectors per label, split into tasks that compare two tiles of about ``tile_rows`` vectors each.
    """
    if not threshold <= 1:
        raise ValueError("threshold must be at most 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    is_valid &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    digest = F.array(
        *[F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)]
    )
    hashed = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )
    deduped = materialize_to_parquet(
        hashed.dropna(subset="digest")
        .groupBy(
            "digest", F.concat_ws(":", F.size("embedding"), "label").alias("block")
        )
        .agg(
            F.min("vec_id").cast("bigint").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("vector"),
        )
    )
    matches = materialize_to_parquet(
        _search_tile_pairs(
            materialize_to_parquet(_build_tiles(deduped, tile_rows)), threshold
        )
    )
    components = connected_components(
        to_undirected(matches.select("id", "root").toDF("src", "dst"))
    )
    link_stats = (
        deduped.select("digest", "id", "copies")
        .join(matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
    )
    component_id = F.coalesce("component", "id", "vec_id")
    return salted_join(
        materialize_to_parquet(hashed.select("vec_id", "digest")),
        link_stats,
        "digest",
        "left",
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalize and quantize vectors, returning their int8 codes, scales and error norms."""
    normalized = _rescale_vectors(vectors)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    scales = (np.abs(normalized).max(axis=1) / MAX_QUANTIZED_VALUE).astype(np.float32)
    codes = np.rint(normalized / scales[:, None])
    errors = np.linalg.norm(normalized - codes * scales[:, None], axis=1)
    return codes.astype(np.int8), scales, errors.astype(np.float32)


def cosine_upper_bounds(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return a matrix of upper bounds on the pairwise cosine similarities of two `quantize` results."""
    (left_codes, left_scales, left_errors), (
        right_codes,
        right_scales,
        right_errors,
    ) = (left, right)
    # Floats represent these integer sums exactly, and NumPy's matmul is much faster on floats.
    dtype = (
        np.float32
        if left_codes.shape[1] * MAX_QUANTIZED_VALUE**2 < 1 << 24
        else np.float64
    )
    bounds = left_codes.astype(dtype) @ right_codes.astype(dtype).T
    bounds *= left_scales[:, None]
    bounds *= right_scales
    bounds += np.outer(1 + left_errors, 1 + right_errors)
    return bounds - (1 - _ROUNDING_TOLERANCE)


def _build_tiles(deduped: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per tile, with both its full-precision and quantized vectors."""
    tile_counts = deduped.groupBy("block").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    members = F.sort_array(F.collect_list(F.struct("id", "copies", "vector"))).alias(
        "members"
    )
    tiles = (
        salted_join(deduped, tile_counts, "block")
        .groupBy("block", "tiles", F.pmod(F.col("digest")[0], "tiles").alias("tile"))
        .agg(members)
        .withColumns(
            {
                "ids": F.col("members.id"),
                "copies": F.col("members.copies"),
                "vectors": F.flatten("members.vector").cast("array<double>"),
            }
        )
    )
    return map_batches(tiles.drop("members"), _quantize_tiles, _TILE_SCHEMA)


def _search_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``links`` count and local component ``root`` of each linked ``id`` per tile pair."""
    right = F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("right")
    pairs = tiles.select("block", F.col("tile").alias("left"), right)
    candidates = map_batches(
        _join_tiles(pairs, tiles, "codes", "scales", "errors"),
        partial(_find_candidates, threshold),
        "block string, left bigint, right bigint, possible binary",
    )
    return map_batches(
        _join_tiles(candidates, tiles, "ids", "copies", "vectors"),
        partial(_verify_candidates, threshold),
        "id bigint, links bigint, root bigint",
    )


def _join_tiles(pairs: DataFrame, tiles: DataFrame, *columns: str) -> DataFrame:
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    for side in ("left", "right"):
        payload = F.struct(*columns).alias(f"{side}_tile")
        tile_payloads = tiles.select("block", F.col("tile").alias(side), payload)
        pairs = pairs.repartition(num_partitions, "block", side).join(
            tile_payloads, ["block", side]
        )
    return pairs


def _tile_to_arrays(tile: pa.StructScalar) -> list[np.ndarray]:
    return [column.values.to_numpy() for column in tile.values()]


def _quantize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_idx in range(len(batch)):
            row = dict(zip(batch.schema.names, batch.slice(row_idx, 1).columns))
            vectors = (
                row["vectors"].flatten().to_numpy().reshape(len(row["ids"][0]), -1)
            )
            codes, scales, errors = quantize(vectors)
            yield row | {
                "codes": [codes.ravel()],
                "scales": [scales],
                "errors": [errors],
            }


def _find_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        tile_arrays = map(_tile_to_arrays, (row["left_tile"], row["right_tile"]))
        quantized = [
            (codes.reshape(len(scales), -1), scales, errors)
            for codes, scales, errors in tile_arrays
        ]
        is_candidate = cosine_upper_bounds(*quantized) >= threshold
        if row["left"] == row["right"]:
            is_candidate = np.triu(is_candidate, 1)
        if is_candidate.any():
            pair_key = {
                name: [row[name].as_py()] for name in ("block", "left", "right")
            }
            yield pair_key | {"possible": [np.packbits(is_candidate).tobytes()]}


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        left = _tile_to_arrays(row["left_tile"])
        right = _tile_to_arrays(row["right_tile"])
        ids, copies, vectors = map(np.append, left, right)
        vectors = _rescale_vectors(vectors.reshape(len(ids), -1))
        is_candidate = np.unpackbits(
            np.frombuffer(row["possible"].as_buffer(), np.uint8)
        )
        src, dst = np.divmod(np.flatnonzero(is_candidate), len(right[0]))
        dst += len(left[0])
        is_match = _compute_cosines(vectors, src, dst) >= threshold
        src, dst = src[is_match], dst[is_match]
        link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = _find_component_roots(len(ids), src, dst)
        yield {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": ids[roots[link_counts > 0]],
        }


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors so squaring cannot overflow, using powers of two to preserve precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_cosines(
    vectors: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = np.empty(len(src))
    batch_size = max(_COMPONENTS_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(src), batch_size):
        src_idx = src[start : start + batch_size]
        dst_idx = dst[start : start + batch_size]
        dot_products = np.einsum("ij,ij->i", vectors[src_idx], vectors[dst_idx])
        cosines[start : start + batch_size] = dot_products / np.sqrt(
            squared_norms[src_idx] * squared_norms[dst_idx]
        )
    return cosines


def _find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
