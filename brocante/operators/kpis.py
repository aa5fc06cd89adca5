"""The six KPIs: events, purchases, revenue, and distinct users, products and sellers.

Events are pre-aggregated by role and id. This deduplicates ids before the shuffle, distributes the
work by id even when there are few groups, and turns each distinct count into a plain row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import translate
from brocante.functions.measures import count_action, revenue, sum_columns
from brocante.functions.times import SlidingWindow, floor_time, window_bounds
from brocante.operators.events import explode_roles
from brocante.operators.joins import broadcast_if_small, union_by_name
from brocante.operators.ordering import with_running_aggregates
from brocante.schema import (
    ADDITIVE_KPIS,
    KPI_NAMES,
    PURCHASE,
    UNIQUE_COUNT_COLUMNS,
    USER,
)
from brocante.scratch import checkpointed
from brocante.sizing import in_small_tasks

# Maps Spark's grouping id to the level name in the city and category cube.
CUBE_LEVELS = {0: "city_category", 1: "city", 2: "category", 3: "all"}


def aggregate_kpis_by_id(events: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate the additive KPIs per (``type``, ``id``) within each group."""
    role_events = events.select(*by, explode_roles(), "action_type", "price")
    return role_events.groupBy(*role_events.columns[:-2]).agg(*event_kpi_aggs())


def event_kpi_aggs() -> list[Column]:
    """Return the aggregate expressions that compute the three additive KPIs from events."""
    aggs = (F.count("*"), count_action(PURCHASE), revenue())
    return [agg.alias(name) for name, agg in zip(ADDITIVE_KPIS, aggs)]


def distinct_count_aggs() -> list[Column]:
    """Return the three distinct count expressions, assuming one row per (``type``, ``id``) in each group."""
    return [
        F.count_if(F.col("type") == role).alias(name)
        for role, name in UNIQUE_COUNT_COLUMNS.items()
    ]


def additive_kpi_aggs() -> list[Column]:
    """Sum the additive KPIs from `aggregate_kpis_by_id`, using only user rows so each event counts once."""
    event_count, purchase_count, total_revenue = (
        F.sum(F.when(F.col("type") == USER, F.col(name))) for name in ADDITIVE_KPIS
    )
    return [
        F.zeroifnull(event_count).alias("total_events"),
        purchase_count.alias("total_achats"),
        total_revenue.alias("revenue"),
    ]


def compute_kpis(events: DataFrame) -> DataFrame:
    """Compute a single row of KPIs. For empty input, purchases and revenue are null and the rest are 0."""
    return aggregate_kpis_by_id(events).agg(
        *additive_kpi_aggs(), *distinct_count_aggs()
    )


@in_small_tasks
def kpis_per_window(events: DataFrame, windowing: SlidingWindow) -> DataFrame:
    """Compute the KPIs per window, pre-aggregating by pane to avoid replicating events across windows."""
    return checkpointed(
        aggregate_kpis_by_id(
            events, floor_time("timestamp_ts", windowing.pane).alias("pane")
        )
        .groupBy(windowing.of("pane"), "type", "id")
        .agg(*sum_columns(*ADDITIVE_KPIS))
        .groupBy(*window_bounds())
        .agg(*additive_kpi_aggs(), *distinct_count_aggs())
    )


def compute_kpi_cube(events: DataFrame) -> DataFrame:
    """Compute KPIs by city and category, with subtotals and a grand total; ``level`` names the grouping set."""
    city = "user_city"
    category = "product_cat"
    entity_key = ["type", "id"]
    grouping_sets = [
        [*entity_key, city, category],
        [*entity_key, city],
        [*entity_key, category],
        entity_key,
    ]
    return (
        aggregate_kpis_by_id(events, city, category)
        .groupingSets(grouping_sets, *entity_key, city, category)
        .agg(F.grouping_id().alias("grouping"), *sum_columns(*ADDITIVE_KPIS))
        .groupBy("grouping", city, category)
        .agg(*additive_kpi_aggs(), *distinct_count_aggs())
        .select(
            translate(F.col("grouping"), CUBE_LEVELS).alias("level"),
            city,
            category,
            *KPI_NAMES,
        )
    )


def compute_cumulative_kpis(kpi_log: DataFrame, vertex_log: DataFrame) -> DataFrame:
    """Compute cumulative KPIs as of each batch from the per-batch logs.

    Each id is counted from the first batch it appears in. A batch without a KPI row is incomplete, and
    its vertices are ignored.
    """
    first_occurrences = (
        vertex_log.filter(F.col("type").isin(*UNIQUE_COUNT_COLUMNS))
        .join(broadcast_if_small(kpi_log.select("batch_id")), "batch_id", "left_semi")
        .groupBy("type", "id")
        .agg(F.min("batch_id").alias("batch_id"))
        .drop("id")
    )
    increments = (
        union_by_name(kpi_log.select("batch_id", *ADDITIVE_KPIS), first_occurrences)
        .groupBy("batch_id")
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ADDITIVE_KPIS],
            *distinct_count_aggs(),
        )
    )
    totals = {name: (F.sum, name) for name in KPI_NAMES}
    return with_running_aggregates(checkpointed(increments), "batch_id", totals)
