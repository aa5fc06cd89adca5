"""Batch reports over the recorded interactions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from brocante.functions.measures import is_action
from brocante.functions.times import DAY, HOUR, SlidingWindow
from brocante.operators import catalog, commerce, kpis, sketches, windows
from brocante.operators.feed_quality import reconcile_ingestion_counts
from brocante.operators.similarity import find_nearest_neighbors, find_similar_pairs
from brocante.plans.inputs import read_clean_interactions, read_valid_interactions
from brocante.schema import LIKE
from brocante.scratch import create_scratch_folder
from brocante.sources.snapshots import publish
from brocante.sources.tables import read_table

IDLE_SINCE = datetime(2026, 3, 12, tzinfo=timezone.utc)


def kpis_sliding_day(
    spark: SparkSession, data_dir: str, length: int = DAY, slide: int = 12 * HOUR
) -> DataFrame:
    """Compute the six KPIs exactly over windows of ``length`` seconds, sliding by ``slide`` seconds."""
    return kpis.kpis_per_window(
        read_clean_interactions(spark, data_dir), SlidingWindow(length, slide)
    )


def kpis_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the six KPIs by city and category, including subtotals and the grand total."""
    return kpis.compute_kpi_cube(read_clean_interactions(spark, data_dir))


def kpis_unique_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and cumulative distinct ID counts."""
    summaries = sketches.daily_summaries(read_clean_interactions(spark, data_dir))
    stored_summaries = publish(
        summaries, work_dir or create_scratch_folder(spark), "daily_summaries"
    )
    return sketches.estimate_distinct_by_period(stored_summaries)


def window_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which the event rate reaches three times that of the preceding hour."""
    return windows.detect_activity_spikes(read_valid_interactions(spark, data_dir))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case loss of events and revenue for each candidate watermark delay."""
    return windows.simulate_watermark_drops(read_valid_interactions(spark, data_dir))


def window_kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily ingested row counts to explain differences between window and KPI totals."""
    return reconcile_ingestion_counts(read_table(spark, data_dir, "interactions"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are unlisted or whose observed category or seller differs from the catalog."""
    listings = read_table(spark, data_dir, "listings")
    return catalog.find_conflicts(read_clean_interactions(spark, data_dir), listings)


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices outside their category's price band and the affected revenue."""
    price_bands = read_table(spark, data_dir, "price_bands")
    return catalog.check_prices(read_valid_interactions(spark, data_dir), price_bands)


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for likes, intents and purchases in each category."""
    return sketches.estimate_price_quantiles(read_valid_interactions(spark, data_dir))


def idle_listings(
    spark: SparkSession, data_dir: str, since: datetime = IDLE_SINCE
) -> DataFrame:
    """Find listings with no interactions since the given time, including those that never had any."""
    listings = read_table(spark, data_dir, "listings")
    return catalog.find_inactive_listings(
        listings, read_valid_interactions(spark, data_dir), since
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day and catalog category."""
    listings = read_table(spark, data_dir, "listings")
    return catalog.get_best_sellers(read_clean_interactions(spark, data_dir), listings)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's reach, activity, revenue and rank."""
    return commerce.score_sellers(read_clean_interactions(spark, data_dir))


def buyer_seller_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into buyer-to-seller edges, with each side's dependence on the other."""
    return commerce.link_buyers_to_sellers(read_clean_interactions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates and times from like to intent to purchase for each category."""
    listings = read_table(spark, data_dir, "listings")
    return commerce.funnel_by_category(
        read_clean_interactions(spark, data_dir), listings
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each daily cohort who return, and who purchase, on later days."""
    return commerce.retention_by_cohort(read_clean_interactions(spark, data_dir))


def product_co_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-occurring products in users' intents and purchases."""
    intents_and_purchases = read_clean_interactions(spark, data_dir).filter(
        ~is_action(LIKE)
    )
    neighbors = find_nearest_neighbors(
        intents_and_purchases.select("product_id", "user_id"), count=10, min_shared=2
    )
    column_mapping = {"owner": "product_id", "other": "other_product_id"}
    return neighbors.drop("other_size").withColumnsRenamed(column_mapping)


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with highly similar intents and purchases, a possible sign of collusion."""
    intents_and_purchases = read_clean_interactions(spark, data_dir).filter(
        ~is_action(LIKE)
    )
    pairs = find_similar_pairs(
        intents_and_purchases.select("user_id", "product_id"), 0.5, min_shared=3
    )
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar audiences of at least five users, with no false negatives."""
    product_users = read_clean_interactions(spark, data_dir).select(
        "product_id", "user_id"
    )
    pairs = find_similar_pairs(product_users, 0.4, min_size=5).drop("nb_shared")
    return pairs.withColumnsRenamed({"owner_a": "product_a", "owner_b": "product_b"})
