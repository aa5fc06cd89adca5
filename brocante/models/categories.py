"""Listing category prediction from users, sellers and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import finite_or_null
from brocante.operators.joins import HotKeys, broadcast_if_small, salted_join
from brocante.scratch import checkpointed
from brocante.sizing import in_small_tasks


@in_small_tasks
def predict_categories(
    events: DataFrame, listings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return ``predicted_cat`` and its ``confidence`` for each listing that has events.

    Labels are the listed categories that occur in ``categories``. A product's features are its
    users, sellers and log-scale price buckets. Each feature votes with the labels of the *other*
    products that share it (leave-one-out), which avoids label leakage and exposes miscategorized listings.
    A product with no votes falls back to the most common label among other products, with confidence 0.
    A product only falls back to its own label if it is the sole labeled product in the catalog.
    """
    valid_categories = categories.distinct().withColumn(
        "listed_cat", F.col("product_cat")
    )
    labels = listings.join(broadcast_if_small(valid_categories), "product_cat", "left")
    price_bucket = F.floor(F.log2(finite_or_null(F.col("price"))))
    features = [
        F.xxhash64(F.lit(i), column)
        for i, column in enumerate(["user_id", "seller_id", price_bucket])
    ]
    product_features = checkpointed(
        events.select(
            "product_id", F.explode(F.array(*features)).alias("trait")
        ).distinct()
    )
    labeled = checkpointed(
        salted_join(
            product_features, labels.select("product_id", "listed_cat"), "product_id"
        )
    )
    feature_label_counts = (
        labeled.filter(F.col("listed_cat").isNotNull())
        .groupBy("trait", F.col("listed_cat").alias("label"))
        .count()
        .groupBy("trait")
        .agg(
            F.collect_list(F.struct("label", "count")).alias("tally"),
            F.sum("count").alias("total"),
        )
    )
    # Shuffle a feature's label counts as one row per product, and explode them only for aggregation.
    hot_keys = HotKeys.find(labeled, ["product_id"])
    salted_key = hot_keys.join_key(["product_id"])
    feature_votes = (
        hot_keys.scatter(
            salted_join(labeled, feature_label_counts, "trait", "left"),
            ["product_id"],
            by=["trait"],
        )
        .drop("trait")
        .repartition(*salted_key)
        .select(*salted_key, "listed_cat", "total", F.inline_outer("tally"))
    )

    leave_one_out_count = F.col("count") - F.col("label").eqNullSafe(
        F.col("listed_cat")
    ).cast("int")
    leave_one_out_total = F.col("total") - F.col("listed_cat").isNotNull().cast("int")
    votes = F.col("votes")
    best_label = F.min(F.when(votes > 0, F.struct(-F.round(votes, 9), "label")))[
        "label"
    ]
    # Leaving one product out can only swap the two most common labels.
    label_counts = (
        labeled.dropna(subset="listed_cat")
        .groupBy("listed_cat")
        .agg(F.count_distinct("product_id").alias("size"))
    )
    top_labels = label_counts.orderBy(F.desc("size"), "listed_cat").take(2)
    fallback_candidates = [
        F.struct(
            (F.col("listed_cat").eqNullSafe(label).cast("int") - size).alias("rank"),
            F.lit(label).alias("label"),
        )
        for label, size in top_labels
    ]
    fallback_label = (
        F.array_min(F.array(*fallback_candidates))["label"]
        if top_labels
        else F.lit(None)
    )
    return checkpointed(
        feature_votes.groupBy(*salted_key, "listed_cat", "label")
        .agg(F.sum(leave_one_out_count / (leave_one_out_total + 1)).alias("votes"))
        .repartition("product_id")
        .groupBy("product_id", "listed_cat", "label")
        .agg(F.sum(votes).alias("votes"))
        .groupBy("product_id", "listed_cat")
        .agg(
            best_label.alias("predicted_cat"),
            F.zeroifnull(F.try_divide(F.max(votes), F.sum(votes))).alias("confidence"),
        )
        .withColumn("predicted_cat", F.coalesce("predicted_cat", fallback_label))
    )
