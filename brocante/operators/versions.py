"""Compact a log of per-batch rows to the current row for each key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import ascending
from brocante.operators.ordering import top_n_per_group
from brocante.schema import EDGE_COLUMNS, VERTEX_COLUMNS, WINDOW_COLUMNS, WINDOW_KEY


def keep_latest_by_key(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the row with the highest ``batch_id`` for each key."""

    def deduplicate(batch_log: DataFrame) -> DataFrame:
        return batch_log.groupBy(*key_columns).agg(
            *_latest_value_aggs(batch_log, key_columns)
        )

    return deduplicate


def compact_windows(window_log: DataFrame) -> DataFrame:
    """Return each window's latest version, with its ``batch_id`` and version count.

    Versions are running totals, so the latest one replaces the others rather than adding to them.
    """
    versions = window_log.select(*WINDOW_COLUMNS, "batch_id").distinct()
    return versions.groupBy(*WINDOW_KEY).agg(
        *_latest_value_aggs(versions, WINDOW_KEY), F.count("*").alias("nb_versions")
    )


def get_latest_vertices(vertex_log: DataFrame) -> DataFrame:
    """Return the latest row per id, breaking ties within a batch by ascending type and label."""
    sort_order = [F.desc("batch_id"), *ascending("type", "label")]
    return top_n_per_group(vertex_log, ["id"], sort_order, 1).select(*VERTEX_COLUMNS)


def get_first_seen_edges(edge_log: DataFrame) -> DataFrame:
    """Return each distinct edge with the ``batch_id`` in which it first appeared."""
    return edge_log.groupBy(*EDGE_COLUMNS).agg(F.min("batch_id").alias("batch_id"))


def _latest_value_aggs(
    batch_log: DataFrame, key_columns: tuple[str, ...]
) -> list[Column]:
    return [
        F.max_by(name, "batch_id").alias(name)
        for name in batch_log.columns
        if name not in key_columns
    ]
