"""Purchase propensity: the probability that a first purchase intent converts within a day."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.measures import count_action, finite_or_null, is_action
from brocante.functions.times import HOUR, seconds_between, shift_time, utc_day
from brocante.operators.joins import salted_join
from brocante.operators.visits import PURCHASE_HORIZON
from brocante.schema import INTENT, LIKE, USER_PRODUCT_KEY, PURCHASE
from brocante.scratch import checkpointed, materialize_to_parquet

# A like within this window before an intent is treated as part of the same purchase decision.
RECENT_LIKE_SECONDS = 3 * HOUR
# Smoothing prior: a user's historical conversion rate gets half weight at this many intents.
HISTORY_PRIOR = 5


def get_first_intents(events: DataFrame) -> DataFrame:
    """Return the first intent for each (user, product) pair, with its ``bought`` label and features.

    The features are ``price``, ``seconds_since_like``, and the user's ``past_intents`` and
    ``past_purchases`` on earlier days.
    """
    event_ts = F.col("timestamp_ts")
    deduplicated_events = materialize_to_parquet(
        events.groupBy(*USER_PRODUCT_KEY, "action_type", event_ts).agg(
            F.min(finite_or_null(F.col("price"))).alias("price")
        )
    )
    first_intents = (
        deduplicated_events.filter(is_action(INTENT))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.min(event_ts).alias("intent_at"),
            F.min_by("price", event_ts).alias("price"),
        )
    )
    seconds_after_intent = seconds_between("intent_at", event_ts)
    bought = F.bool_or(
        is_action(PURCHASE) & seconds_after_intent.between(0, PURCHASE_HORIZON)
    )
    seconds_since_like = F.min(
        F.when(is_action(LIKE) & (seconds_after_intent <= 0), -seconds_after_intent)
    )
    intents = checkpointed(
        salted_join(deduplicated_events.drop("price"), first_intents, USER_PRODUCT_KEY)
        .groupBy(*first_intents.columns)
        .agg(bought.alias("bought"), seconds_since_like.alias("seconds_since_like"))
        .withColumn("day", utc_day("intent_at"))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    user_history = (
        deduplicated_events.filter(~is_action(LIKE))
        .groupBy("user_id", utc_day(event_ts).alias("day"))
        .agg(
            count_action(INTENT).alias("intents"),
            count_action(PURCHASE).alias("purchases"),
        )
        .select(
            "user_id",
            "day",
            F.zeroifnull(F.sum("intents").over(prior_days_window)).alias(
                "past_intents"
            ),
            F.zeroifnull(F.sum("purchases").over(prior_days_window)).alias(
                "past_purchases"
            ),
        )
    )
    return salted_join(intents, user_history, ["user_id", "day"]).drop("day")


def predict_purchases(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Predict the purchase ``probability`` for each first intent from ``start`` until ``end``.

    A logistic regression is trained on intents whose one-day conversion window ends before ``start``.
    Features are point-in-time: none uses data from after its intent.
    """
    intents = (
        checkpointed(get_first_intents(events))
        .withColumn("features", array_to_vector(F.array(*_feature_columns())))
        .withColumn("label", F.col("bought").cast("double"))
    )
    training = intents.filter(shift_time("intent_at", PURCHASE_HORIZON) < start)
    to_score = intents.filter(
        (F.col("intent_at") >= start) & (F.col("intent_at") < end)
    )
    num_examples, num_purchases = training.agg(
        F.count("*"), F.count_if("bought")
    ).first()
    if 0 < num_purchases < num_examples:
        model = LogisticRegression(regParam=0.001, tol=1e-4, probabilityCol="odds").fit(
            training
        )
        scored = model.transform(to_score).withColumn(
            "probability", vector_to_array("odds")[1]
        )
    else:
        scored = to_score.withColumn(
            "probability", F.lit((num_purchases + 1) / (num_examples + 2))
        )
    return scored.select("user_id", "product_id", "intent_at", "bought", "probability")


def _feature_columns() -> list[Column]:
    price = F.when(F.col("price") > 0, F.col("price"))
    seconds_since_like = F.col("seconds_since_like")
    smoothed_count = F.greatest("past_intents", "past_purchases") + HISTORY_PRIOR
    features = [
        F.log1p(price),
        price.isNull(),
        seconds_since_like.isNotNull(),
        seconds_since_like <= RECENT_LIKE_SECONDS,
        F.col("past_purchases") / smoothed_count,
        F.col("past_intents") / smoothed_count,
    ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]
