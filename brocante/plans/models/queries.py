"""Model jobs. Interactions before a cutoff are used for training, and later ones for evaluation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brocante.models.categories import predict_categories
from brocante.models.forecast import forecast_activity
from brocante.models.propensity import predict_purchases
from brocante.models.segments import segment_users
from brocante.plans.inputs import read_clean_interactions, read_valid_interactions
from brocante.sources.tables import read_table

CUTOFF = datetime(2026, 3, 12, tzinfo=timezone.utc)


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each new intent in the three days from the cutoff."""
    events = read_clean_interactions(spark, data_dir)
    return predict_purchases(events, cutoff, cutoff + timedelta(days=3))


def hourly_activity_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly activity per category for four days from the cutoff, using the previous ten."""
    events = read_valid_interactions(spark, data_dir)
    day = timedelta(days=1)
    return forecast_activity(events, cutoff - 10 * day, cutoff, cutoff + 4 * day)


def user_segments_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by their like, intent and purchase activity."""
    return segment_users(read_clean_interactions(spark, data_dir))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's category to fill missing values and flag miscategorized listings."""
    listings = read_table(spark, data_dir, "listings")
    categories = read_table(spark, data_dir, "price_bands").select("product_cat")
    return predict_categories(
        read_clean_interactions(spark, data_dir), listings, categories
    )
