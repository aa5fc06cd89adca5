"""Seller, buyer, conversion funnel and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.columns import explode_rows
from brocante.functions.measures import (
    action_counts,
    count_action,
    is_action,
    total_revenue,
    sum_columns,
)
from brocante.functions.times import utc_day
from brocante.operators.joins import (
    HotKeys,
    salted_join,
    salted_lookup_join,
    union_by_name,
)
from brocante.operators.ordering import histogram_median, with_running_aggregates
from brocante.schema import ACTIONS, INTENT, LIKE, USER_PRODUCT_KEY, PURCHASE
from brocante.scratch import checkpointed, materialize_to_parquet


def score_sellers(events: DataFrame) -> DataFrame:
    """Compute each seller's reach, activity, revenue and rank by purchase count."""
    partners = explode_rows(
        {"is_user": True, "partner": F.col("user_id")},
        {"is_user": False, "partner": F.col("product_id")},
    )
    is_user = F.col("is_user")
    metric_columns = ("nb_aime", "nb_vout", "nb_achat", "revenue")
    sellers = checkpointed(
        events.select("seller_id", "action_type", "price", partners)
        .groupBy("seller_id", "is_user", "partner")
        .agg(*action_counts(), total_revenue().alias("revenue"))
        .groupBy("seller_id")
        .agg(
            F.count_if(~is_user).alias("nb_products"),
            F.count_if(is_user).alias("nb_users"),
            F.count_if(is_user & (F.col("nb_achat") > 0)).alias("nb_buyers"),
            *[
                F.sum(F.when(is_user, F.col(name))).alias(name)
                for name in metric_columns
            ],
        )
    )
    # Derive ranks from a histogram of purchase counts to avoid a global sort of all sellers.
    sales_histogram = (
        sellers.groupBy("nb_achat").count().withColumn("descent", -F.col("nb_achat"))
    )
    ranks = with_running_aggregates(
        sales_histogram, "descent", {"ahead": (F.sum, "count")}, strictly_before=True
    ).select("nb_achat", (F.zeroifnull("ahead") + 1).alias("sales_rank"))
    return salted_join(sellers, ranks, "nb_achat").select(
        *sellers.columns, "sales_rank"
    )


def link_buyers_to_sellers(events: DataFrame) -> DataFrame:
    """Aggregate purchases per buyer-seller pair, with its share of the seller's sales and an exclusivity flag."""
    purchased_product = F.when(is_action(PURCHASE), F.col("product_id")).alias("bought")
    user_seller_stats = checkpointed(
        events.groupBy("user_id", "seller_id", purchased_product)
        .agg(count_action(PURCHASE).alias("nb_achat"), total_revenue().alias("revenue"))
        .groupBy("user_id", "seller_id")
        .agg(
            *sum_columns("nb_achat"),
            F.count("bought").alias("nb_products"),
            *sum_columns("revenue"),
        )
    )
    links = user_seller_stats.filter(F.col("nb_achat") > 0)
    seller_sales = links.groupBy("seller_id").agg(F.sum("nb_achat").alias("sales"))
    single_seller_flags = user_seller_stats.groupBy("user_id").agg(
        (F.count("*") == 1).alias("only_seller")
    )
    return salted_lookup_join(
        links, seller_id=seller_sales, user_id=single_seller_flags
    ).select(
        *links.columns,
        (F.col("nb_achat") / F.col("sales")).alias("seller_share"),
        "only_seller",
    )


def funnel_by_category(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each category's like-intent-purchase funnel of (user, product) pairs and median time to purchase."""
    stage_columns = ("nb_liked", "nb_wanted", "nb_bought")
    stage_counts = checkpointed(
        _compute_funnel_stages(events)
        .groupBy("product_id", "seconds")
        .agg(
            *[
                count_action(action).alias(name)
                for action, name in zip(ACTIONS, stage_columns)
            ]
        )
        .join(listings.select("product_id", "product_cat"), "product_id", "left")
        .groupBy("product_cat", "seconds")
        .agg(*sum_columns(*stage_columns))
    )
    duration_histogram = stage_counts.filter(F.col("seconds").isNotNull())
    return (
        union_by_name(
            stage_counts,
            histogram_median(duration_histogram, "product_cat", "seconds", "nb_bought"),
        )
        .groupBy("product_cat")
        .agg(
            *sum_columns(*stage_columns),
            (F.sum("nb_bought") / F.sum("nb_liked")).alias("conversion"),
            F.max("median").alias("median_seconds"),
        )
    )


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Compute daily active users, buyers and retention for each cohort of users first seen on the same day."""
    # In both windows, a partition holds at most one row per calendar day.
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("nb_active").over(Window.partitionBy("cohort_day"))
    return (
        events.groupBy("user_id", utc_day("timestamp_ts").alias("day"))
        .agg(F.bool_or(is_action(PURCHASE)).alias("bought"))
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("nb_active"), F.count_if("bought").alias("nb_buyers"))
        .select(
            "cohort_day",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "nb_active",
            "nb_buyers",
            (F.col("nb_active") / cohort_size).alias("retention"),
        )
    )


def _compute_funnel_stages(events: DataFrame) -> DataFrame:
    """Return each (user, product) pair's first like, intent and purchase, each at or after the previous stage.

    On purchase rows, ``seconds`` is the time elapsed since the like.
    """
    epoch_seconds = F.unix_seconds("timestamp_ts")
    action_times = materialize_to_parquet(
        events.groupBy(
            *USER_PRODUCT_KEY, "action_type", F.when(~is_action(LIKE), epoch_seconds)
        )
        .agg(F.min(epoch_seconds).alias("second"))
        .select(*USER_PRODUCT_KEY, "action_type", "second")
    )
    hot_keys = HotKeys.find(action_times, USER_PRODUCT_KEY)

    def compute_next_stage(stage: DataFrame, action: str) -> DataFrame:
        previous_stage = stage.select(
            *USER_PRODUCT_KEY, "liked", F.col("second").alias("since")
        )
        return (
            salted_join(
                action_times.filter(is_action(action)),
                previous_stage,
                USER_PRODUCT_KEY,
                hot=hot_keys,
            )
            .filter(F.col("second") >= F.col("since"))
            .groupBy(*USER_PRODUCT_KEY, "action_type", "liked")
            .agg(F.min("second").alias("second"))
        )

    likes = action_times.filter(is_action(LIKE)).withColumn("liked", F.col("second"))
    intents = compute_next_stage(likes, INTENT)
    purchases = compute_next_stage(intents, PURCHASE).withColumn(
        "seconds", F.col("second") - F.col("liked")
    )
    return union_by_name(likes, intents, purchases)
