"""Sketch- and sample-based estimates for queries that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.columns import translate, uniform_hash
from brocante.functions.measures import finite_or_null
from brocante.functions.times import utc_day
from brocante.operators.graph_tables import explode_event_edges
from brocante.schema import (
    EDGE_COLUMNS,
    INTENT,
    LIKE,
    OFFER,
    PURCHASE,
    ROLE_FIELDS,
    UNIQUE_COUNT_COLUMNS,
)

# 2^14 HyperLogLog registers: 16 KB per sketch at most, and a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
SAMPLE_RATES = {PURCHASE: 0.5, INTENT: 0.2, LIKE: 0.1, OFFER: 0.1}


def id_sketch_aggs() -> dict[str, Column]:
    """Return a HyperLogLog aggregate for each distinct-count KPI.

    Ids are hashed first because Spark's sketch ignores empty strings, which are valid ids.
    """
    return {
        UNIQUE_COUNT_COLUMNS[role]: F.hll_sketch_agg(
            F.xxhash64(field), SKETCH_PRECISION
        )
        for role, field in ROLE_FIELDS.items()
    }


def daily_summaries(events: DataFrame) -> DataFrame:
    """Aggregate events into one bounded-size row per day: an event count and a sketch per id type."""
    return events.groupBy(utc_day("timestamp_ts").alias("event_day")).agg(
        F.count("*").alias("total_events"),
        *[sketch.alias(name) for name, sketch in id_sketch_aggs().items()],
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct id counts.

    Reads only the output of `daily_summaries`, which has one row per calendar day.
    """

    def build_period_metrics(start_offset: int) -> Column:
        window_spec = Window.orderBy(F.unix_date("event_day")).rangeBetween(
            start_offset, Window.currentRow
        )
        estimates = [
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window_spec)).alias(name)
            for name in UNIQUE_COUNT_COLUMNS.values()
        ]
        return F.struct(
            F.sum("total_events").over(window_spec).alias("total_events"), *estimates
        )

    metrics_by_period = {
        "day": build_period_metrics(0),
        "week": build_period_metrics(-6),
        "to_date": build_period_metrics(Window.unboundedPreceding),
    }
    return (
        summaries.withColumns(metrics_by_period)
        .unpivot("event_day", list(metrics_by_period), "span", "figures")
        .select("event_day", "span", "figures.*")
    )


def estimate_price_quantiles(
    events: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of finite prices per category and action, to within ``rank_error``."""
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        events.filter(finite_or_null(F.col("price")).isNotNull())
        .groupBy("product_cat", "action_type")
        .agg(
            F.count("*").alias("nb_prices"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def sample_graph_edges(
    events: DataFrame, rates: Mapping[str, float] = SAMPLE_RATES, seed: int = 42
) -> DataFrame:
    """Sample distinct edges, stratified by relationship and weighted by the inverse sampling rate.

    Sampling uses a hash of the edge and the seed. It is deterministic, never drops a sampled edge
    when events are added, and filters rows before the shuffle.
    """
    rate = translate(F.col("relationship"), rates, 0.0)
    return (
        events.select(explode_event_edges())
        .filter(uniform_hash(F.lit(seed), *EDGE_COLUMNS) < rate)
        .distinct()
        .withColumn("weight", 1 / rate)
    )
