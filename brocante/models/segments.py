"""Behavioral user segmentation using k-means on like, intent, purchase and product counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import action_counts
from brocante.operators.ordering import top_n_rows
from brocante.scratch import checkpointed

COUNT_COLUMNS = ("nb_aime", "nb_vout", "nb_achat", "nb_products")


def segment_users(
    events: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each user's counts, ``segment``, and ``distance`` from the segment centroid.

    The features are ln(1 + x) of each count. Many users share a feature vector, so k-means runs on
    the distinct vectors, weighted by user count. If there are at most ``num_segments`` distinct
    vectors, each becomes its own segment.
    """
    users = checkpointed(
        events.groupBy("user_id").agg(
            *action_counts(), F.count_distinct("product_id").alias("nb_products")
        )
    )
    features = {name: F.log1p(name) for name in COUNT_COLUMNS}
    feature_vector = array_to_vector(F.array(*features.values()))
    weight = F.col("count")
    distinct_vectors = checkpointed(users.groupBy(*COUNT_COLUMNS).count()).withColumn(
        "features", feature_vector
    )
    if distinct_vectors.count() <= num_segments:
        ranked_vectors = top_n_rows(distinct_vectors, COUNT_COLUMNS, num_segments)
        return users.join(F.broadcast(ranked_vectors), list(COUNT_COLUMNS)).select(
            *users.columns,
            (F.col("position") - 1).alias("segment"),
            F.lit(0.0).alias("distance"),
        )

    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
    ).fit(distinct_vectors)
    centroids = (
        model.transform(distinct_vectors)
        .groupBy("segment")
        .agg(
            *[
                (F.sum(weight * x) / F.sum(weight)).alias(f"mean_{name}")
                for name, x in features.items()
            ]
        )
    )
    distance = F.sqrt(
        sum((x - F.col(f"mean_{name}")) ** 2 for name, x in features.items())
    )
    return (
        model.transform(users.withColumn("features", feature_vector))
        .join(F.broadcast(centroids), "segment")
        .select(*users.columns, "segment", distance.alias("distance"))
    )
