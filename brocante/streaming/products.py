"""Streaming product and category tables. Late events update the hourly windows they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.functions.measures import (
    activity_metrics,
    count_action,
    finite_or_null,
    sum_columns,
)
from brocante.functions.times import HOUR, floor_time, shift_time
from brocante.operators.events import clean_events, valid_events
from brocante.operators.incremental import read_matching_rows
from brocante.operators.joins import null_safe_semi_join
from brocante.operators.ordering import top_n_per_group
from brocante.operators.versions import keep_latest_by_key
from brocante.schema import PURCHASE
from brocante.sources.store import Batch, Table
from brocante.streaming.jobs import ROCKSDB_STATE_SETTINGS, TableJob

CATEGORY_HOURS = Table(
    "category_hours",
    "window_start timestamp, product_cat string, nb_events bigint, nb_aime bigint, "
    "nb_vout bigint, nb_achat bigint, revenue double",
    fold=keep_latest_by_key("window_start", "product_cat"),
)
PRODUCT_HOURS = Table(
    "product_hours",
    "window_start timestamp, product_id string, nb_events bigint",
    day_of="window_start",
)
TRENDING = Table(
    "trending_products",
    "window_start timestamp, position int, product_id string, nb_events bigint, "
    "previous_events bigint",
    fold=keep_latest_by_key("window_start", "position"),
)
PRODUCT_STATE = Table(
    "product_state",
    "product_id string, seller_id string, product_cat string, price double, "
    "first_seen timestamp, last_seen timestamp, nb_achat bigint",
    fold=keep_latest_by_key("product_id"),
)


def category_job(listings: DataFrame) -> TableJob:
    """Maintain hourly activity per category in `CATEGORY_HOURS`.

    The category comes from the catalog, falling back to the event's own. Each batch is pre-aggregated
    by product so that popular products do not skew the join, and the catalog is filtered to the
    products in the batch.
    """
    key_cols = CATEGORY_HOURS.columns[:2]
    metric_cols = CATEGORY_HOURS.columns[2:]
    catalog = listings.select("product_id", F.col("product_cat").alias("listed_cat"))

    def prepare(events: DataFrame) -> DataFrame:
        required_cols = ["product_id", "product_cat", "action_type", "price"]
        return valid_events(events).select(_hour_window_start(), *required_cols)

    def update(events: DataFrame, batch: Batch) -> None:
        product_metrics = batch.cache(
            events.groupBy(*key_cols, "product_id").agg(*activity_metrics())
        )
        matched_listings = null_safe_semi_join(
            catalog, product_metrics.select("product_id").distinct()
        )
        new_metrics = (
            product_metrics.join(matched_listings, "product_id", "left")
            .withColumn("product_cat", F.coalesce("listed_cat", "product_cat"))
            .select(*key_cols, *metric_cols)
        )
        existing_metrics = read_matching_rows(
            batch, CATEGORY_HOURS, product_metrics.select("window_start")
        )
        batch.write(
            CATEGORY_HOURS,
            new_metrics.unionByName(existing_metrics)
            .groupBy(*key_cols)
            .agg(*sum_columns(*metric_cols)),
        )

    return TableJob("categories", prepare, update)


def trending_job(top_n: int = 5) -> TableJob:
    """Maintain each hour's top products by event count in `TRENDING`, with their previous-hour counts.

    Counts only increase, so an hour's new top products must come from its existing top products or
    from the products in the batch. Only those candidates are looked up and ranked.
    """
    key_cols = ["window_start", "product_id"]

    def explode_hour_with_offset(offset: int) -> Column:
        hours = F.array("window_start", shift_time("window_start", offset))
        return F.explode(hours).alias("window_start")

    def update(events: DataFrame, batch: Batch) -> None:
        counts = events.groupBy(*key_cols).agg(F.count("*").alias("nb_events"))
        new_counts = batch.write(PRODUCT_HOURS, counts)
        top_products = read_matching_rows(
            batch, TRENDING, new_counts.select(explode_hour_with_offset(HOUR))
        )
        candidates = new_counts.select(*key_cols).unionByName(
            top_products.select(*key_cols)
        )
        existing_counts = read_matching_rows(
            batch,
            PRODUCT_HOURS,
            candidates.select(explode_hour_with_offset(-HOUR), "product_id"),
        )
        hour = F.col("window_start")
        event_count = F.col("nb_events")
        zero = F.lit(0).cast("bigint")
        current_and_next_hour = explode_rows(
            {"window_start": hour, "nb_events": event_count, "previous_events": zero},
            {
                "window_start": shift_time(hour, HOUR),
                "nb_events": zero,
                "previous_events": event_count,
            },
        )
        candidate_counts = (
            new_counts.unionByName(existing_counts)
            .select("product_id", current_and_next_hour)
            .groupBy(*key_cols)
            .agg(*sum_columns("nb_events", "previous_events"))
            .join(candidates, key_cols, "left_semi")
        )
        order_by = [F.desc("nb_events"), "product_id"]
        batch.write(
            TRENDING,
            top_n_per_group(candidate_counts, ["window_start"], order_by, top_n),
        )

    return TableJob(
        "trending",
        lambda events: clean_events(events).select(_hour_window_start(), "product_id"),
        update,
    )


def product_state_job() -> TableJob:
    """Maintain each product's latest seller, category and price, by event time, in `PRODUCT_STATE`."""

    def latest_non_null(value: Column) -> Column:
        time_desc_value_asc = F.struct(
            -F.unix_seconds("timestamp_ts"), value.alias("value")
        )
        return F.min(F.when(value.isNotNull(), time_desc_value_asc))["value"]

    def prepare(events: DataFrame) -> DataFrame:
        return (
            clean_events(events)
            .groupBy("product_id")
            .agg(
                latest_non_null(F.col("seller_id")).alias("seller_id"),
                latest_non_null(F.col("product_cat")).alias("product_cat"),
                latest_non_null(finite_or_null(F.col("price"))).alias("price"),
                F.min("timestamp_ts").alias("first_seen"),
                F.max("timestamp_ts").alias("last_seen"),
                count_action(PURCHASE).alias("nb_achat"),
            )
        )

    return TableJob(
        "product_state",
        prepare,
        lambda changed, batch: batch.write(PRODUCT_STATE, changed),
        output_mode="update",
        settings=ROCKSDB_STATE_SETTINGS,
    )


def _hour_window_start() -> Column:
    return floor_time("timestamp_ts", HOUR).alias("window_start")
