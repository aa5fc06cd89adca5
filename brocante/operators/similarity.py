"""Exact Jaccard similarity between sets, without pairing all the owners of a common item.

Sets are given as (owner, item) rows: a user and the products in their basket, or a product and
the users in its audience. Sets are never collected into arrays, so they can be arbitrarily large.

Both searches sort each set's items by descending frequency and match two sets on their rarest
shared item. As a result, very frequent items generate almost no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.functions.measures import sum_columns
from brocante.operators.joins import (
    HOT_KEY_ROWS,
    fanout_join,
    salted_join,
    salted_lookup_join,
    union_by_name,
)
from brocante.operators.ordering import (
    with_running_aggregates,
    top_n_per_group,
    top_n_rows,
    with_position,
)
from brocante.scratch import checkpointed

# Items with more owners than this are common: their pairs are pruned and spread across many tasks.
COMMON_ITEM_OWNERS = 100
# Caps a set's bitmap signature at 64 bytes. Further common items are counted without the bitmap.
ITEMS_WITH_BITS = 512
# A common item is "loose" if less than this fraction of its owner pairs need to be compared.
LOOSE_SHARE = 0.25

_WORD_BITS = 64
_PAIR_COLUMNS = ("owner", "size", "other", "other_size")


def find_similar_pairs(
    members: DataFrame, min_similarity: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all pairs (``owner_a``, ``owner_b``, ``nb_shared``, ``similarity``) meeting the thresholds.

    Two filters, neither with false negatives, prune candidates before computing the exact overlap:

    * If two sets share n items, the rarest shared item is at position n or later in both (prefix
      and position filtering, Xiao et al. 2008).
    * Each item flips one bit of its set's signature, so the Hamming distance between signatures is
      at most the size of the sets' symmetric difference (bitmap filtering, Sandes et al. 2020).
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(f"min_similarity must be in (0, 1], got {min_similarity}")
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator().as_integer_ratio()
    )

    def meets_thresholds(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return (overlap >= min_shared) & (
            overlap * denominator >= union_size * numerator
        )

    hashed_members = _deduplicate_members(members).withColumn(
        "bit", F.pmod(F.hash("item"), _WORD_BITS)
    )
    rows = _prepare_shared_items(hashed_members, max(min_size, min_shared), _WORD_BITS)
    ranked_rows = checkpointed(with_position(rows, "rarity", ["owner"], _block_width()))
    size, position = F.col("size"), F.col("position")
    larger_set_rows = ranked_rows.filter(meets_thresholds(position, size, position))
    smaller_set_rows = _as_other(
        ranked_rows.filter(meets_thresholds(position, size, size)),
        "position",
        "signature",
    )

    other_size = F.col("other_size")
    hamming_distance = F.bit_count(
        F.col("signature")[0].bitwiseXOR(F.col("other_signature")[0])
    )
    max_overlap = F.least(
        position, "other_position", F.floor((size + other_size - hamming_distance) / 2)
    )
    candidates = (
        _join_on_item(larger_set_rows, smaller_set_rows)
        .filter(_is_other_smaller())
        .filter(meets_thresholds(max_overlap, size, other_size))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    return (
        _count_shared_items(checkpointed(candidates), ranked_rows, ranked_rows)
        .filter(meets_thresholds(F.col("nb_shared"), size, other_size))
        .select(
            F.least("owner", "other").alias("owner_a"),
            F.greatest("owner", "other").alias("owner_b"),
            "nb_shared",
            _jaccard_similarity(),
        )
    )


def find_nearest_neighbors(
    members: DataFrame, count: int, min_shared: int = 2
) -> DataFrame:
    """Return each owner's ``count`` nearest neighbors, breaking ties by ascending neighbor id.

    Output columns are ``owner``, ``position``, ``other``, ``other_size``, ``nb_shared`` and
    ``similarity``. Items are handled with four strategies, none of which can miss a neighbor:

    * Rare items are self-joined, and the matches are counted per pair of owners.
    * Owners of a common item are joined only to its candidates (`_select_candidates`). Overlap
      from the pruned rows is added afterwards.
    * The most frequent items each get a signature bit, so a pair's overlap on them comes from a
      bitmap intersection. Only the top pairs from these items are shuffled.
    * If there are more common items than bits, those whose owners rarely share a second item are
      handled separately, pairing only the owners that do (`_count_overlap_via_second_items`).
    """
    members = _deduplicate_members(members)
    is_common = F.col("owners") > COMMON_ITEM_OWNERS
    common_items = checkpointed(_compute_item_stats(members).filter(is_common))
    loose_items = None
    loose_overlaps = None
    if min_shared > 1 and common_items.count() > ITEMS_WITH_BITS:
        loose_items, loose_overlaps = _count_overlap_via_second_items(
            _prepare_shared_items(members.withColumn("bit", F.lit(0)), min_shared, 0)
        )
        common_items = common_items.join(loose_items, "item", "left_anti")
    most_common_items = top_n_rows(common_items, ["rarity"], ITEMS_WITH_BITS)
    item_bits = checkpointed(
        most_common_items.select("item", (F.col("position") - 1).alias("bit"))
    )
    width = item_bits.count()
    rows = _prepare_shared_items(
        members.join(F.broadcast(item_bits), "item", "left"), min_shared, width
    )
    if loose_items is not None:
        rows = checkpointed(salted_join(rows, loose_items, "item", "left_anti"))
    overlap_agg = (F.max("nb_shared") + F.count("item")).alias("nb_shared")
    if width:
        common = rows.filter(is_common)
        has_bit = F.col("bit").isNotNull()
        candidates = checkpointed(_select_candidates(common, count, min_shared))
        non_bitmap_candidates = rows.filter(~is_common).unionByName(
            candidates.filter(~has_bit)
        )
        matches = union_by_name(
            _meetings(rows.filter(~has_bit), non_bitmap_candidates, width),
            _top_neighbors_by_bitmap(
                rows.filter(has_bit),
                candidates.filter(has_bit),
                width,
                count,
                min_shared,
            ),
        )
        overlaps = matches.groupBy(*_PAIR_COLUMNS).agg(overlap_agg)
        # Unless the bitmap is full, every common item has a bit and is already counted.
        if width == ITEMS_WITH_BITS:
            overlaps = _add_pruned_item_counts(
                checkpointed(overlaps), common.filter(~has_bit), candidates
            )
    else:
        overlaps = _meetings(rows, rows, width).groupBy(*_PAIR_COLUMNS).agg(overlap_agg)
    if loose_overlaps is not None:
        overlaps = union_by_name(
            overlaps.filter(F.col("nb_shared") >= min_shared), loose_overlaps
        )
        overlaps = overlaps.groupBy(*_PAIR_COLUMNS).agg(
            F.max("nb_shared").alias("nb_shared")
        )
    scored_pairs = overlaps.filter(F.col("nb_shared") >= min_shared).select(
        "*", _jaccard_similarity()
    )
    return _top_n_by_similarity(scored_pairs, count).select(
        "owner", "position", "other", "other_size", "nb_shared", "similarity"
    )


def _count_overlap_via_second_items(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the loose items and the exact ``nb_shared`` of pairs sharing one plus another item.

    Each row of a common item uses the cheaper of two strategies. A set no larger than the item's
    owner count is expanded to (item, second item) keys and self-joined on them. A larger set is
    compared with all the item's owners. An item is *loose* if this generates far fewer pairs than
    pairing all of its owners.
    """
    common = rows.filter(F.col("owners") > COMMON_ITEM_OWNERS)
    is_small_set = F.col("size") <= F.col("owners")
    item_pair_key = ["item", "second"]
    second_items = rows.select("owner", F.col("item").alias("second"))
    small_set_rows = common.filter(is_small_set).select("owner", "size", "item")
    item_pairs = fanout_join(
        small_set_rows, second_items, ["owner"], COMMON_ITEM_OWNERS
    )
    item_pairs = checkpointed(item_pairs.filter(F.col("item") != F.col("second")))
    item_pair_counts = checkpointed(
        item_pairs.groupBy(*item_pair_key).count().filter(F.col("count") > 1)
    )
    join_costs = union_by_name(
        item_pair_counts.select(
            "item", (F.col("count") * (F.col("count") - 1.0)).alias("pairs")
        ),
        common.select(
            "item",
            "owners",
            F.when(~is_small_set, 2.0 * F.col("owners")).otherwise(0).alias("pairs"),
        ),
    )
    classified_items = join_costs.groupBy("item").agg(
        (F.sum("pairs") < LOOSE_SHARE * F.pow(F.max("owners"), 2)).alias("is_loose")
    )
    loose_items = checkpointed(classified_items.filter("is_loose").select("item"))

    loose_item_pairs = checkpointed(
        salted_join(
            item_pairs,
            salted_join(item_pair_counts, loose_items, "item").select(*item_pair_key),
            item_pair_key,
        )
    )
    others = loose_item_pairs.withColumnsRenamed(
        {"owner": "other", "size": "other_size"}
    )
    small_set_overlaps = (
        fanout_join(loose_item_pairs, others, item_pair_key, COMMON_ITEM_OWNERS)
        .filter(F.col("owner") < F.col("other"))
        .repartition("owner", "other")
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.count("*") / F.count_distinct("item") + 1)
            .cast("bigint")
            .alias("nb_shared")
        )
    )
    loose_item_rows = checkpointed(salted_join(common, loose_items, "item"))
    large_set_pairs = (
        _join_on_item(loose_item_rows.filter(~is_small_set), _as_other(loose_item_rows))
        .filter(_is_other_smaller())
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    overlaps = small_set_overlaps.unionByName(
        _count_shared_items(checkpointed(large_set_pairs), rows, rows)
    )
    forward_pair = {name: F.col(name) for name in _PAIR_COLUMNS}
    reverse_pair = dict(
        zip(_PAIR_COLUMNS, map(F.col, _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2]))
    )
    return loose_items, overlaps.select(
        explode_rows(forward_pair, reverse_pair), "nb_shared"
    )


def _is_other_smaller() -> Column:
    """Check whether the ``other`` set is the smaller of the pair, breaking ties by owner id."""
    return F.struct("other_size", "other") < F.struct(
        F.col("size").alias("other_size"), F.col("owner").alias("other")
    )


def _top_neighbors_by_bitmap(
    rows: DataFrame, candidates: DataFrame, width: int, count: int, min_shared: int
) -> DataFrame:
    """Return each owner's nearest candidates, counting overlap on bitmap items only.

    A first pass hashes the candidates into buckets and takes each bucket's maximum similarity. The
    ``count``-th highest is a lower bound for the nearest neighbors, leaving few rows to sort.
    """

    def score_pairs(owner_rows: DataFrame) -> DataFrame:
        is_rarest_shared_item = _count_shared_bits(width, F.col("bit")) == 1
        matches = _meetings(owner_rows, candidates, width).filter(is_rarest_shared_item)
        return matches.filter(F.col("nb_shared") >= min_shared).select(
            "*", _jaccard_similarity()
        )

    bucket = F.pmod(F.hash("other"), 2 * count)
    bucket_maxima = (
        score_pairs(rows).groupBy("owner", bucket).agg(F.max("similarity").alias("bar"))
    )
    thresholds = top_n_per_group(bucket_maxima, ["owner"], [F.desc("bar")], count)
    thresholds = thresholds.filter(F.col("position") == count).select("owner", "bar")
    scored_pairs = score_pairs(checkpointed(rows.join(thresholds, "owner", "left")))
    qualifying_pairs = scored_pairs.filter(F.col("similarity") >= F.zeroifnull("bar"))
    return _top_n_by_similarity(qualifying_pairs, count).select(
        *_PAIR_COLUMNS, "nb_shared"
    )


def _select_candidates(common: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Select the common-item rows that can make their owner a nearest neighbor.

    An item's owners are grouped by their prefix of more frequent items. A set that matches one of
    them on this item overlaps at least as much with the rest of the group, so only the smallest
    sets can rank. ``count + 1`` rows are kept per group because self-matches are excluded.
    """
    prefix_columns = {
        "depth": F.lit(1).cast("bigint"),
        "mark_a": F.xxhash64(F.lit(1), "item"),
        "mark_b": F.xxhash64(F.lit(2), "item"),
    }
    prefix_aggs = {
        name: (F.sum if name == "depth" else F.bit_xor, name) for name in prefix_columns
    }
    prefix_rows = with_running_aggregates(
        common.withColumns(prefix_columns),
        "rarity",
        prefix_aggs,
        ["owner"],
        _block_width(),
    )
    eligible_rows = prefix_rows.filter(F.col("depth") >= min_shared)
    smallest_sets = top_n_per_group(
        eligible_rows, ["item", *prefix_columns], ["size", "owner"], count + 1
    )
    return smallest_sets.select(*common.columns)


def _add_pruned_item_counts(
    overlaps: DataFrame, common: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add to each pair's overlap the shared common items for which ``other`` was pruned."""
    pruned_rows = common.join(candidates, ["owner", "item"], "left_anti")
    pruned_overlaps = _count_shared_items(
        overlaps.select(*_PAIR_COLUMNS), pruned_rows, common
    )
    return (
        overlaps.unionByName(pruned_overlaps)
        .groupBy(*_PAIR_COLUMNS)
        .agg(*sum_columns("nb_shared"))
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    return checkpointed(members.toDF("owner", "item").distinct())


def _compute_item_stats(members: DataFrame) -> DataFrame:
    """Compute each item's ``owners`` count and ``rarity``, a sort key (descending count, then hash)."""
    tie_breaker = F.shiftrightunsigned(F.xxhash64("item"), 32)
    rarity = -(F.shiftleft(F.least("owners", F.lit(1 << 30)), 32) + tie_breaker)
    return (
        members.groupBy("item")
        .agg(F.count("*").alias("owners"))
        .withColumn("rarity", rarity)
    )


def _prepare_shared_items(members: DataFrame, min_size: int, width: int) -> DataFrame:
    """Keep rows whose set has at least ``min_size`` items and whose item has multiple owners.

    Adds the `_compute_item_stats` columns and the full set's ``size`` and ``signature``. The
    signature is a ``width``-bit bitmap, stored as an array of words, in which each item flips its
    ``bit`` if it has one.
    """

    def build_signature_word(word_offset: int) -> Column:
        bit_index = F.col("bit") - word_offset
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        return F.bit_xor(
            F.when(bit_index.between(0, _WORD_BITS - 1), bit_mask).otherwise(0)
        )

    set_stats = members.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.array(*map(build_signature_word, _word_offsets(width))).alias("signature"),
    )
    return checkpointed(
        salted_lookup_join(
            members,
            owner=set_stats.filter(F.col("size") >= min_size),
            item=_compute_item_stats(members).filter(F.col("owners") > 1),
        )
    )


def _word_offsets(width: int) -> range:
    return range(0, max(width, 1), _WORD_BITS)


def _count_shared_bits(width: int, start_bit: Column | int = 0) -> Column:
    """Count the bits set in both signatures of a pair, from ``start_bit`` onward."""
    counts = []
    for word_index, word_offset in enumerate(_word_offsets(width)):
        shared_bits = F.col("signature")[word_index].bitwiseAND(
            F.col("other_signature")[word_index]
        )
        shift = F.greatest(F.lit(start_bit) - word_offset, F.lit(0))
        bit_count = F.bit_count(
            F.call_function("shiftrightunsigned", shared_bits, shift)
        )
        counts.append(F.when(shift < _WORD_BITS, bit_count).otherwise(0))
    return sum(counts)


def _block_width() -> Column:
    """Return the scan block width: one block per set, or 256 per owner count for very large sets."""
    return F.when(F.col("size") > HOT_KEY_ROWS, 1 << 24).otherwise((1 << 63) - 1)


def _as_other(rows: DataFrame, *extra_columns: str) -> DataFrame:
    renamed = [F.col(name).alias(f"other_{name}") for name in ("size", *extra_columns)]
    return rows.select("item", F.col("owner").alias("other"), *renamed)


def _join_on_item(rows: DataFrame, others: DataFrame) -> DataFrame:
    return fanout_join(rows, others, ["item"], COMMON_ITEM_OWNERS)


def _meetings(rows: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Join owners to candidates on item, excluding self-matches; ``nb_shared`` counts shared bits."""
    return (
        _join_on_item(rows, _as_other(candidates, "signature"))
        .filter(F.col("owner") != F.col("other"))
        .withColumn("nb_shared", _count_shared_bits(width))
    )


def _top_n_by_similarity(scored_pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        scored_pairs, ["owner"], [F.desc("similarity"), "other"], count
    )


def _count_shared_items(
    pairs: DataFrame, other_rows: DataFrame, owner_rows: DataFrame
) -> DataFrame:
    """Count, per pair, the items ``other`` has in ``other_rows`` and ``owner`` has in ``owner_rows``."""
    other_items = other_rows.select(F.col("owner").alias("other"), "item")
    return (
        fanout_join(pairs, other_items, ["other"], COMMON_ITEM_OWNERS)
        .join(owner_rows.select("owner", "item"), ["owner", "item"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("nb_shared"))
    )


def _jaccard_similarity() -> Column:
    union_size = F.col("size") + F.col("other_size") - F.col("nb_shared")
    return (F.col("nb_shared") / union_size).alias("similarity")
