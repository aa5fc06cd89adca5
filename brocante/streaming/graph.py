"""Streaming interaction graph and its KPIs, with no limit on event lateness.

Each event is exploded into *facts*: its ids, their roles, its product label and its two edges.
Spark's on-disk keyed state tracks every fact and flags those first seen in the current batch. Only
new facts are written, so the cost of a batch depends on its size rather than on the history. Facts
are aggregated instead of deduplicated because partial aggregation combines hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows, position_in_order
from brocante.functions.measures import sum_columns
from brocante.operators.events import clean_events
from brocante.operators.graph_tables import (
    build_edges,
    build_vertices,
    preferred_vertices,
)
from brocante.operators.incremental import looked_up
from brocante.operators.joins import union_by_name
from brocante.operators.kpis import compute_kpis, event_kpi_aggs
from brocante.operators.ordering import with_running_aggregates
from brocante.schema import (
    ADDITIVE_KPIS,
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    KPI_NAMES,
    KPI_SCHEMA,
    OFFER,
    PRODUCT,
    ROLE_FIELDS,
    UNIQUE_COUNT_COLUMNS,
    VERTEX_SCHEMA,
)
from brocante.scratch import checkpointed
from brocante.session import run_concurrently
from brocante.sizing import small_tasks, min_shuffle_partitions
from brocante.sources.store import Batch, Store, Table
from brocante.streaming.jobs import ROCKSDB_STATE_SETTINGS, TableJob

VERTICES = Table("vertices", VERTEX_SCHEMA, fold=preferred_vertices, published=True)
EDGES = Table("edges", EDGE_SCHEMA, published=True)
KPIS = Table("kpis", KPI_SCHEMA, whole=True, published=True)

# Functions that build each table from a bounded set of clean events.
BUILDERS = {VERTICES: build_vertices, EDGES: build_edges, KPIS: compute_kpis}
# Snapshot shuffles use at least one partition for this many events in the batch.
EVENTS_PER_PARTITION = 250_000

# Fact kinds. All events contribute to a single TOTAL fact.
ID, ROLE, LABEL, EDGE, TOTAL = range(5)
_FACT_COLUMNS = ("kind", "subject", "detail", "type")


class WriteStep(NamedTuple):
    """The fact kinds a table requires and the function that writes it from a batch's facts."""

    kinds: tuple[int, ...]
    write: Callable[[DataFrame, Batch], object]


def _write_vertices(facts: DataFrame, batch: Batch) -> None:
    """Upsert vertices. Only existing ids with a new role or label can change a published row."""
    is_candidate = _is_new(LABEL) | (_is_new(ROLE) & (F.col("type") != PRODUCT))
    label = F.concat_ws(" - ", "subject", "detail").alias("label")
    candidate = F.struct(position_in_order(F.col("type"), ROLE_FIELDS), "type", label)
    candidates = batch.cache(
        facts.filter(is_candidate | _is_new(ID))
        .groupBy(F.col("subject").alias("id"))
        .agg(
            F.min(F.when(is_candidate, candidate)).alias("best"),
            F.bool_or(_is_new(ID)).alias("is_new"),
        )
    )
    existing_ids = candidates.filter(~F.col("is_new")).select("id")
    batch.write(
        VERTICES,
        candidates.select("id", "best.*"),
        partial(looked_up, keys=existing_ids),
    )


def _write_edges(facts: DataFrame, batch: Batch) -> None:
    batch.write(
        EDGES,
        facts.filter(_is_new(EDGE)).select(*_FACT_COLUMNS[1:]).toDF(*EDGE_COLUMNS),
    )


def _write_kpis(facts: DataFrame, batch: Batch) -> None:
    """Update the KPIs: take totals from the state unless the batch is empty, and add new ids to the distinct counts."""
    increments = [
        (F.col("type") == role).cast("bigint").alias(name)
        for role, name in UNIQUE_COUNT_COLUMNS.items()
    ]
    totals = [
        F.when(F.col("kind") == TOTAL, F.col(name)).alias(name)
        for name in ADDITIVE_KPIS
    ]
    updates = facts.filter(_is_new(ROLE) | (F.col("kind") == TOTAL)).select(
        *totals, *increments
    )
    latest_totals = [
        F.max_by(name, "total_events").alias(name) for name in ADDITIVE_KPIS
    ]
    batch.write(
        KPIS,
        _fill_null_counts(
            union_by_name(batch.store.read(KPIS), updates).agg(
                *latest_totals, *sum_columns(*UNIQUE_COUNT_COLUMNS.values())
            )
        ),
    )


VERTEX_STEP = WriteStep((ID, ROLE, LABEL), _write_vertices)
EDGE_STEP = WriteStep((EDGE,), _write_edges)
KPI_STEP = WriteStep((ROLE, TOTAL), _write_kpis)


def graph_job(
    steps: Collection[WriteStep] = (VERTEX_STEP, EDGE_STEP, KPI_STEP),
    write_aliases: bool = True,
    name: str = "graph",
) -> TableJob:
    """Incrementally maintain the tables of ``steps`` over all clean events, committing them together."""

    def update(facts: DataFrame, batch: Batch) -> None:
        changed_facts = facts.filter(F.col("is_new") | (F.col("kind") == TOTAL))
        if len(steps) > 1:
            # Materialize the cache first; otherwise each concurrent step would update the state.
            batch.cache(changed_facts).count()
        run_concurrently(
            facts.sparkSession,
            *[partial(step.write, changed_facts, batch) for step in steps],
        )

    prepare = partial(
        _aggregate_facts, kinds={kind for step in steps for kind in step.kinds}
    )
    return TableJob(
        name,
        prepare,
        update,
        "update",
        ROCKSDB_STATE_SETTINGS,
        write_aliases=write_aliases,
        small_tasks=True,
    )


def snapshot_job(write_aliases: bool = True) -> TableJob:
    """Overwrite the vertices, edges and KPIs in one commit, using only the current batch's events."""

    def prepare(events: DataFrame) -> DataFrame:
        return clean_events(events).select(
            *ROLE_FIELDS.values(), "product_cat", "action_type", "price"
        )

    def update(events: DataFrame, batch: Batch) -> None:
        event_count = batch.cache(events).count()
        writes = [
            partial(batch.write, replace(table, whole=True), build(events))
            for table, build in BUILDERS.items()
        ]
        with min_shuffle_partitions(
            events.sparkSession, event_count / EVENTS_PER_PARTITION
        ):
            run_concurrently(events.sparkSession, *writes)

    return TableJob(
        "graph_snapshots",
        prepare,
        update,
        write_aliases=write_aliases,
        small_tasks=True,
    )


def read_current_kpis(store: Store) -> DataFrame:
    """Return the latest published KPI row, or a row with zero counts if none exists yet."""
    return _fill_null_counts(store.read(KPIS).agg(*sum_columns(*KPI_NAMES)))


def get_snapshot_sizes(store: Store) -> DataFrame:
    """Return the KPIs and the vertex and edge counts of each non-empty `snapshot_job` batch."""
    vertex_counts = (
        store.log(VERTICES).groupBy("batch_id").agg(F.count("*").alias("vertex_count"))
    )
    edge_counts = (
        store.log(EDGES).groupBy("batch_id").agg(F.count("*").alias("edge_count"))
    )
    return store.log(KPIS).join(vertex_counts, "batch_id").join(edge_counts, "batch_id")


def get_cumulative_sizes(store: Store) -> DataFrame:
    """Return the KPIs and cumulative vertex and edge counts after each non-empty `graph_job` batch."""
    kpis = store.log(KPIS)
    non_empty_batches = (
        kpis.filter(F.col("total_events") > 0)
        .groupBy("total_events")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    vertices = (
        store.log(VERTICES).groupBy("id").agg(F.min("batch_id").alias("batch_id"))
    )
    increments = (
        union_by_name(non_empty_batches, vertices, store.log(EDGES))
        .groupBy("batch_id")
        .agg(F.count("id").alias("vertex_count"), F.count("src").alias("edge_count"))
    )
    running_aggs = {name: (F.sum, name) for name in ("vertex_count", "edge_count")}
    with small_tasks(vertices):
        return kpis.join(
            with_running_aggregates(checkpointed(increments), "batch_id", running_aggs),
            "batch_id",
        )


def _aggregate_facts(events: DataFrame, kinds: Collection[int]) -> DataFrame:
    """Aggregate events into a stream of facts, setting ``is_new`` on those first seen in the current batch."""
    user, product, seller = map(F.col, ROLE_FIELDS.values())
    null_string = F.lit(None).cast("string")
    facts = [
        *[
            (ID, F.col(field), null_string, null_string)
            for field in ROLE_FIELDS.values()
        ],
        *[
            (ROLE, F.col(field), null_string, role)
            for role, field in ROLE_FIELDS.items()
        ],
        (LABEL, product, F.col("product_cat"), PRODUCT),
        (EDGE, user, product, F.col("action_type")),
        (EDGE, seller, product, OFFER),
        (TOTAL, null_string, null_string, null_string),
    ]
    exploded_facts = explode_rows(
        *[dict(zip(_FACT_COLUMNS, fact)) for fact in facts if fact[0] in kinds]
    )
    totals = event_kpi_aggs() if TOTAL in kinds else []
    # In a stream, current_timestamp() is the batch timestamp: constant across rows and stable on replay.
    return (
        clean_events(events)
        .select(
            exploded_facts,
            "action_type",
            "price",
            F.current_timestamp().alias("batch_time"),
        )
        .groupBy(*_FACT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *totals)
    )


def _is_new(kind: int) -> Column:
    return F.col("is_new") & (F.col("kind") == kind)


def _fill_null_counts(kpis: DataFrame) -> DataFrame:
    return kpis.fillna(0, ["total_events", *UNIQUE_COUNT_COLUMNS.values()])
