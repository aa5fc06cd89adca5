"""Batch upserts into stored tables. Rerunning a job leaves the data values unchanged.

Windows and vertices are written as a full snapshot that replaces the previous version on commit.
Edges are immutable, so only new ones are appended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.operators.joins import union_by_name
from brocante.schema import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    VERTEX_SCHEMA,
    WINDOW_KEY,
    WINDOW_SCHEMA,
)
from brocante.scratch import materialize_to_parquet
from brocante.sizing import small_tasks
from brocante.sources.store import Store, Table
from brocante.sources.tables import conform_to_schema

WINDOW_VERSIONS = Table(
    "windows", f"{WINDOW_SCHEMA}, origin string", whole=True, published=True
)
VERTEX_VERSIONS = Table(
    "vertices", f"{VERTEX_SCHEMA}, outcome string", whole=True, published=True
)
DISTINCT_EDGES = Table("edges", f"{EDGE_SCHEMA}, first_batch_id bigint", published=True)


def seed_table(store: Store, table: Table, df: DataFrame) -> None:
    """Initialize a table from ``df`` (one row per key), unless the store already has a batch."""
    if not store.batch_count():
        with small_tasks(df), store.next_batch() as batch:
            batch.write(table, conform_to_schema(df, table.schema))


def upsert_windows(store: Store, windows: DataFrame) -> DataFrame:
    """Upsert recomputed windows; ``origin`` is inserted, replaced or kept."""
    return _upsert(
        store, WINDOW_VERSIONS, windows, WINDOW_KEY, lambda _: F.lit("replaced")
    )


def upsert_vertices(store: Store, vertices: DataFrame) -> DataFrame:
    """Upsert vertices by id; ``outcome`` is inserted, updated, unchanged or kept."""

    def when_matched(is_unchanged: Column) -> Column:
        return F.when(is_unchanged, "unchanged").otherwise("updated")

    return _upsert(store, VERTEX_VERSIONS, vertices, ["id"], when_matched)


def merge_edges(store: Store, edges: DataFrame) -> DataFrame:
    """Deduplicate the edges and insert those not already in the table.

    Returns the full table with the ``outcome`` of each edge: inserted, matched, or kept if it is
    absent from ``edges``.
    """
    target_df = store.read(DISTINCT_EDGES).withColumn("is_stored", F.lit(True))
    outcome = (
        F.when(F.bool_and("is_stored"), "kept")
        .when(F.bool_or("is_stored"), "matched")
        .otherwise("inserted")
    )
    with small_tasks(target_df, edges):
        merged_df = materialize_to_parquet(
            union_by_name(target_df, edges.withColumn("is_stored", F.lit(False)))
            .groupBy(*EDGE_COLUMNS)
            .agg(
                outcome.alias("outcome"),
                F.min("first_batch_id").alias("first_batch_id"),
            )
        )
    with store.next_batch() as batch:
        batch.write(DISTINCT_EDGES, merged_df.filter(F.col("outcome") == "inserted"))
    return merged_df


def _upsert(
    store: Store,
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    when_matched: Callable[[Column], Column],
) -> DataFrame:
    """Merge and commit the table's next version; its last column holds each key's merge outcome."""
    *value_columns, outcome_column = [
        name for name in table.columns if name not in key_columns
    ]
    target_df = store.read(table)
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise(when_matched(old == new))
    )
    merged_df = (
        target_df.select(*key_columns, F.struct(*value_columns).alias("old"))
        .join(
            source_df.select(*key_columns, F.struct(*value_columns).alias("new")),
            list(key_columns),
            "full",
        )
        .select(
            *key_columns,
            F.coalesce(new, old).alias("current"),
            outcome.alias(outcome_column),
        )
        .select(*key_columns, "current.*", outcome_column)
    )
    with store.next_batch() as batch:
        return batch.write(table, merged_df)
