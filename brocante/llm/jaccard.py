"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Shuffle packed hashes once to find shingles shared by multiple documents. Documents with too
   few shared shingles cannot reach the threshold, which prunes most of a corpus.
3. Sort each remaining document's shingles by exact frequency. A shingle's anchor is the smallest
   id of any document containing it, and each document is routed to the anchors of its shortest
   safe prefix. Similar documents always share an anchor, while boilerplate adds no candidates.
4. Partition each anchor's documents into tiles of bounded size. Each task joins two tiles,
   extending the prefixes based on cost (see `prefixes`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.graph.components import connected_components
from brocante.llm.arrays import build_list_array, find_runs, hash_int64, tally
from brocante.llm.batches import (
    Columns,
    BatchTransform,
    map_groups,
    map_texts,
    use_small_batches,
    apply_text_udf,
)
from brocante.llm.prefixes import list_links, merge_components
from brocante.llm.words import Words, shingles
from brocante.operators.joins import (
    HOT_KEY_MIN_ROWS,
    HotKeys,
    skew_aware_join,
    broadcast_if_small,
    salted_join,
)
from brocante.scratch import materialize_to_parquet
from brocante.session import shuffle_cleanup

# Approximate number of shingles compared per bucket in step 2.
SHINGLES_PER_BUCKET = 1_000_000
# Approximate number of shingles per tile. Each document adds a fixed overhead of `_DOCUMENT_LOAD`.
TILE_LOAD = 1_000_000
_DOCUMENT_LOAD = 10_000


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    has one shingle. Null or blank text has no shingles and is never linked. Duplicate rows count
    once, rows with a null ``doc_id`` are dropped, and other columns are ignored. An id with
    conflicting shingle sets is never linked and reports the size of its largest set. Shingles are
    compared by their 64-bit hashes.

    The constructor scans the texts twice and materializes the inputs to `components` and `links`.

    Attributes:
        members: One row per ``doc_id`` with ``n_rows``, ``n_shingles`` and ``representative``,
            the smallest id with the same shingle set.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        tile_load: int = TILE_LOAD,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._tile_load = tile_load
        texts = documents.select("doc_id", "text").dropna(subset="doc_id")
        with shuffle_cleanup(documents.sparkSession), use_small_batches(
            documents.sparkSession
        ):
            self.members = materialize_to_parquet(_group_exact_duplicates(texts, width))
            self._sets = materialize_to_parquet(
                self._ordered_sets(self._promising_sets(texts, width))
            )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

        Joining each tile with its two neighbours connects a large cluster of near-duplicates in linear
        time. Documents left outside an anchor's main component are then compared with all its tiles.
        """
        merge = partial(merge_components, self._threshold)
        schema = "src bigint, dst bigint"
        anchored_sets = _explode_anchors(self._sets).withColumn(
            "component", F.col("doc_id")
        )
        anchors = materialize_to_parquet(self._anchors(anchored_sets))
        tile = _assign_tile("tiles")
        adjacent_tiles = F.array_distinct(
            F.array(F.pmod(tile - 1, "tiles"), F.pmod(tile + 1, "tiles"))
        )
        edges = _join_tiles(
            _join_anchor_plans(anchored_sets, anchors),
            tile,
            adjacent_tiles,
            merge,
            schema,
        )
        components = _find_components(edges)
        large_anchors = anchors.filter(F.col("tiles") > 3)
        if not large_anchors.isEmpty():
            missed_edges = materialize_to_parquet(
                _join_tiles(*self._strays(components, large_anchors), merge, schema)
            )
            if not missed_edges.isEmpty():
                components = _find_components(
                    components.toDF("dst", "src").unionByName(missed_edges)
                )
        joined = skew_aware_join(
            self.members,
            components.toDF("representative", "component"),
            "representative",
            "left",
        )
        component = F.coalesce("component", "representative").alias("component_id")
        return joined.select("doc_id", "n_shingles", component)

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as ``src``, ``dst`` (the larger id) and ``jaccard``.

        The pair count is roughly quadratic in cluster size; `components` avoids enumerating the pairs.
        """
        anchored_sets = _explode_anchors(self._sets)
        anchored_sets = _join_anchor_plans(
            anchored_sets, materialize_to_parquet(self._anchors(anchored_sets))
        )
        all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
        transform = partial(list_links, self._threshold)
        schema = "src bigint, dst bigint, jaccard double"
        return _join_tiles(
            anchored_sets, _assign_tile("tiles"), all_tiles, transform, schema
        ).distinct()

    def _promising_sets(self, texts: DataFrame, width: int) -> DataFrame:
        """Return representatives with enough shared ``shingles`` to match, and their full set ``size``."""
        (total_shingles,) = self.members.agg(F.sum("n_shingles")).first()
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            math.ceil((total_shingles or 0) / SHINGLES_PER_BUCKET), parallelism
        )
        schema = "lot bigint, holders array<bigint>, shingles array<bigint>"
        buckets = map_texts(
            texts,
            partial(_partition_shingles, width, num_buckets),
            schema,
            "doc_id",
            chunk_bytes=2 << 20,
        )
        shared_shingles = map_groups(
            buckets, ["lot"], _find_shared_shingles, "doc_id bigint, shingle bigint"
        )
        representatives = self.members.filter(
            F.col("doc_id") == F.col("representative")
        ).filter("is_clear")
        numerator, denominator = self._threshold.as_integer_ratio()
        return materialize_to_parquet(
            shared_shingles.groupBy("doc_id")
            .agg(F.collect_set("shingle").alias("shingles"))
            .join(
                representatives.select("doc_id", F.col("n_shingles").alias("size")),
                "doc_id",
            )
            .filter(
                denominator * F.size("shingles").cast("bigint")
                >= numerator * F.col("size")
            )
        )

    def _ordered_sets(self, sets: DataFrame) -> DataFrame:
        """Sort each set's ``shingles`` by ascending frequency and add the ``anchors`` of its prefix."""
        postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        frequencies = materialize_to_parquet(
            postings.groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("doc_id").alias("anchor"),
                F.min("size").alias("smallest"),
            )
            .filter(F.col("holders") > 1)
        )
        numer, denom = self._threshold.as_integer_ratio()

        def can_be_first_match(entry: Column, position: Column) -> Column:
            remaining = (F.size("entries") - position).cast("bigint")
            size = F.col("size")
            return (denom * remaining >= numer * size) & (
                (numer + denom) * remaining >= numer * (size + entry.smallest)
            )

        entry = F.struct("holders", "shingle", "anchor", "smallest")
        anchors = F.array_distinct(F.filter("entries", can_be_first_match).anchor)
        hot_keys = HotKeys.largest(frequencies, ["shingle"], "holders")
        return (
            salted_join(postings, frequencies, "shingle", hot=hot_keys)
            .groupBy("doc_id", "size")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                "doc_id",
                "size",
                F.col("entries.shingle").alias("shingles"),
                anchors.alias("anchors"),
            )
        )

    def _anchors(self, anchored_sets: DataFrame) -> DataFrame:
        """Compute the number of ``tiles`` for each anchor shared by at least two sets."""
        sizes = anchored_sets.groupBy("anchor").agg(
            F.count("*").alias("sets"), F.sum("load").alias("load")
        )
        return sizes.filter(F.col("sets") > 1).select(
            "anchor", "sets", self._tiles_for("load").alias("tiles")
        )

    def _strays(
        self, components: DataFrame, anchors: DataFrame
    ) -> tuple[DataFrame, Column, Column]:
        """Return the rows, tile and partner tiles covering all pairs not within an anchor's main component."""
        sets = self._sets.join(components, "doc_id", "left")
        anchored_sets = _explode_anchors(
            materialize_to_parquet(
                sets.withColumn("component", F.coalesce("component", "doc_id"))
            )
        )
        plans = (
            anchored_sets.groupBy("anchor", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("anchor")
            .agg(
                F.max(F.struct("load", "component")).component.alias("main"),
                self._tiles_for(F.max("load")).alias("main_tiles"),
                self._tiles_for(F.sum("load") - F.max("load")).alias("stray_tiles"),
            )
            .filter(F.col("stray_tiles") > 0)
            .join(anchors, "anchor")
        )
        in_main = F.col("component") == F.col("main")
        num_other_tiles = F.col("stray_tiles")
        tile = F.when(in_main, num_other_tiles + _assign_tile("main_tiles")).otherwise(
            _assign_tile("stray_tiles")
        )
        partners = F.sequence(
            F.lit(0),
            num_other_tiles + F.when(in_main, 0).otherwise(F.col("main_tiles")) - 1,
        )
        return (
            _join_anchor_plans(anchored_sets, materialize_to_parquet(plans)),
            tile,
            partners,
        )

    def _tiles_for(self, load: Column | str) -> Column:
        return F.ceil(F.try_divide(load, F.lit(self._tile_load)))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, plus all rows with a null id.

    Rows that share an id are deduplicated by text. Retained rows are returned unchanged.
    """
    join = JaccardJoin(documents, threshold, width)
    near_duplicate_ids = (
        join.components()
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    result = documents.join(
        broadcast_if_small(materialize_to_parquet(near_duplicate_ids)),
        "doc_id",
        "left_anti",
    )
    repeated_ids = join.members.filter(F.col("n_rows") > 1).select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_ids = broadcast_if_small(repeated_ids)
        deduplicated = result.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        result = result.join(repeated_ids, "doc_id", "left_anti").unionByName(
            deduplicated
        )
    return result.select(*[result[f"`{name}`"] for name in documents.columns])


def _group_exact_duplicates(texts: DataFrame, width: int) -> DataFrame:
    summary = apply_text_udf(
        partial(_digest_shingle_sets, width), "size bigint, one bigint, two bigint"
    )
    is_matchable = (F.min("summary") == F.max("summary")) & (F.max("summary").size > 0)
    summaries = materialize_to_parquet(
        texts.select("doc_id", summary.alias("summary"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("summary").size.alias("n_shingles"),
            F.when(is_matchable, F.max("summary")).alias("digest"),
        )
    )
    representatives = materialize_to_parquet(
        summaries.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    return skew_aware_join(summaries, representatives, "digest", "left").select(
        "doc_id",
        "n_rows",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("representative"),
        F.col("first").isNotNull().alias("is_clear"),
    )


def _explode_anchors(sets: DataFrame) -> DataFrame:
    """Return one row per set and anchor, with the ``load`` the set adds to a tile."""
    load = F.size("shingles").cast("bigint") + _DOCUMENT_LOAD
    return sets.withColumns({"anchor": F.explode("anchors"), "load": load}).drop(
        "anchors"
    )


def _join_anchor_plans(anchored_sets: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each row to its anchor's tiling plan. Rows hold entire sets, so even a few can cause skew."""
    return salted_join(
        anchored_sets,
        plans,
        "anchor",
        hot=HotKeys.largest(plans, ["anchor"], "sets", HOT_KEY_MIN_ROWS),
    )


def _assign_tile(num_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_tiles_col)


def _join_tiles(
    anchored_sets: DataFrame,
    tile: Column,
    partners: Column,
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    """Apply ``transform`` once to the combined sets of each (tile, partner tile) pair."""
    paired = anchored_sets.withColumn("partner", F.explode(partners))
    paired = paired.withColumns(
        {"low": F.least(tile, "partner"), "high": F.greatest(tile, "partner")}
    )
    # Repartition explicitly: a join can leave rows partitioned by anchor, with all its tiles in one task.
    key = ["anchor", "low", "high"]
    return map_groups(paired.repartition(*key), key, transform, schema)


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.distinct()).select(
        F.col("id").alias("doc_id"), "component"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_blanks(texts)
    return tally(*shingles(words.hashes(), words.counts, width))[:2]


def _digest_shingle_sets(width: int, texts: pa.Array) -> Columns:
    """Compute the size and an order-independent 128-bit digest of each shingle set."""
    row_indices, hashes = _build_shingle_sets(texts, width)
    summary = {"size": np.bincount(row_indices, minlength=len(texts))}
    for field in ("one", "two"):
        summary[field], hashes = np.zeros(len(texts), np.int64), hash_int64(hashes)
        np.add.at(summary[field], row_indices, hashes)
    return summary


def _partition_shingles(
    width: int, lots: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash-partition each chunk's distinct shingles into ``lots`` buckets, with one document id each.

    If a shingle repeats within a chunk, all its occurrences also go to a bucket salted by chunk,
    where they are detected as shared. This keeps very common shingles from skewing a single bucket.
    """
    for chunk in chunks:
        doc_ids = chunk["doc_id"].to_numpy().astype(np.int64)
        row_indices, hashes = _build_shingle_sets(chunk["text"], width)
        order = np.argsort(hashes)
        starts, sizes = find_runs(hashes[order])
        distinct_indices = order[starts]
        shared_indices = order[np.repeat(sizes > 1, sizes)]
        indices = np.append(distinct_indices, shared_indices)
        bucket_ids = (
            np.append(
                hashes[distinct_indices],
                hash_int64(hashes[shared_indices] + doc_ids[0]),
            )
            % lots
        )
        bucket_ids, indices = np.divmod(
            np.sort(bucket_ids * len(hashes) + indices), max(len(hashes), 1)
        )
        starts, sizes = find_runs(bucket_ids)
        yield {
            "lot": bucket_ids[starts],
            "holders": build_list_array(sizes, doc_ids[row_indices[indices]]),
            "shingles": build_list_array(sizes, hashes[indices]),
        }


def _find_shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (
        [batch[name].flatten() for name in ("holders", "shingles")] for batch in batches
    )
    doc_ids, hashes = np.concatenate([np.array(part) for part in parts], axis=1)
    order = np.argsort(hashes)
    _, sizes = find_runs(hashes[order])
    shared_indices = np.sort(order[np.repeat(sizes > 1, sizes)])
    yield {"doc_id": doc_ids[shared_indices], "shingle": hashes[shared_indices]}
