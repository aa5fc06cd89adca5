"""Reports that compare events with the product catalog and its price bands.

Events are aggregated by product before they are joined to the catalog, so a high-traffic product
contributes only a few rows and does not skew the join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.functions.measures import (
    count_action,
    finite_or_null,
    is_action,
    total_revenue,
)
from brocante.functions.times import utc_day
from brocante.operators.joins import broadcast_if_small
from brocante.operators.ordering import top_n_per_group
from brocante.schema import PURCHASE


def find_conflicts(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Find products that are unlisted or whose events have a different category or seller than the listing."""
    observed_products = events.groupBy("product_id", "product_cat", "seller_id").agg(
        F.count("*").alias("nb_events"),
        F.min("timestamp_ts").alias("first_seen"),
        F.max("timestamp_ts").alias("last_seen"),
    )
    catalog = listings.select(
        "product_id", F.struct("product_cat", "seller_id").alias("listing")
    )

    def build_mismatch_check(problem: str, field: str) -> dict:
        observed = F.col(field)
        listed = F.col("listing")[field]
        return {
            "problem": F.when(observed != listed, problem),
            "seen": observed,
            "listed": listed,
        }

    problems = explode_rows(
        {
            "problem": F.when(F.col("listing").isNull(), "unlisted"),
            "seen": "",
            "listed": "",
        },
        build_mismatch_check("category", "product_cat"),
        build_mismatch_check("seller", "seller_id"),
    )
    return (
        observed_products.join(catalog, "product_id", "left")
        .select("*", problems)
        .filter(F.col("problem").isNotNull())
        .groupBy("product_id", "problem", "seen", "listed")
        .agg(
            F.sum("nb_events").alias("nb_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def check_prices(events: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Count missing and out-of-band prices per category, and sum the revenue of out-of-band purchases."""
    price = finite_or_null(F.col("price"))
    is_below_min = price < F.col("min_price")
    is_above_max = price > F.col("max_price")
    out_of_band_revenue = F.when(
        is_action(PURCHASE) & (is_below_min | is_above_max), price
    )
    return (
        events.join(broadcast_if_small(price_bands), "product_cat", "left")
        .groupBy("product_cat", F.col("min_price").isNotNull().alias("has_band"))
        .agg(
            F.count("*").alias("nb_events"),
            F.count_if(price.isNull()).alias("nb_unpriced"),
            F.count_if(is_below_min).alias("nb_below"),
            F.count_if(is_above_max).alias("nb_above"),
            F.zeroifnull(F.sum(out_of_band_revenue)).alias("doubtful_revenue"),
        )
    )


def find_inactive_listings(
    listings: DataFrame, events: DataFrame, since: datetime
) -> DataFrame:
    """Return listings with no events at or after ``since``, with a summary of their earlier activity."""
    product_activity = events.groupBy("product_id").agg(
        F.count("*").alias("nb_events"),
        F.max("timestamp_ts").alias("last_event_at"),
        F.bool_or(is_action(PURCHASE)).alias("ever_bought"),
    )
    return (
        listings.join(product_activity, "product_id", "left")
        .filter(F.col("last_event_at").isNull() | (F.col("last_event_at") < since))
        .fillna({"nb_events": 0, "ever_bought": False})
    )


def get_best_sellers(
    events: DataFrame, listings: DataFrame, count: int = 10
) -> DataFrame:
    """Return the ``count`` most purchased products per day and catalog category."""
    daily_sales = (
        events.groupBy(utc_day("timestamp_ts").alias("event_day"), "product_id")
        .agg(
            F.count("*").alias("nb_events"),
            count_action(PURCHASE).alias("nb_achat"),
            total_revenue().alias("revenue"),
        )
        .filter(F.col("nb_achat") > 0)
        .join(listings.select("product_id", "product_cat"), "product_id", "left")
    )
    sort_order = [F.desc("nb_achat"), F.desc("nb_events"), "product_id"]
    return top_n_per_group(
        daily_sales, ["event_day", "product_cat"], sort_order, count
    ).select(
        "event_day",
        "product_cat",
        "position",
        "product_id",
        "nb_events",
        "nb_achat",
        "revenue",
    )
