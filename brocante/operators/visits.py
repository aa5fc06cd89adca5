"""User behavior over time: sessionization and intent-to-purchase matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brocante.functions.measures import (
    count_action,
    is_action,
    total_revenue,
    sum_columns,
)
from brocante.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    seconds_between,
    period_index,
)
from brocante.operators.joins import salted_join
from brocante.schema import INTENT, USER_PRODUCT_KEY, PURCHASE

SESSION_GAP = 30 * MINUTE
PURCHASE_HORIZON = DAY


def session_pieces(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate events by user, product and ``slot``, a time bucket of ``gap`` seconds.

    Inactivity within a slot cannot exceed the gap, so a slot never spans two sessions.
    """
    slot = floor_time("timestamp_ts", gap).alias("slot")
    return events.groupBy("user_id", slot, "product_id").agg(
        F.min("timestamp_ts").alias("first_at"),
        F.max("timestamp_ts").alias("last_at"),
        F.count("*").alias("nb_events"),
        count_action(PURCHASE).alias("nb_achat"),
        total_revenue().alias("revenue"),
    )


def assemble_sessions(partial_sessions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge stored `session_pieces` into sessions, splitting on inactivity over ``gap`` seconds.

    Only each user's slots are sorted: at most 48 per day by default, regardless of event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_seconds = seconds_between(F.lag("last_at").over(user_window), "first_at")
    slots = (
        partial_sessions.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opening", F.when(idle_seconds <= gap, None).otherwise(F.col("first_at"))
        )
        .select(
            "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
        )
    )
    return (
        salted_join(partial_sessions, slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *sum_columns("nb_events"),
            F.count_distinct("product_id").alias("nb_products"),
            *sum_columns("nb_achat", "revenue"),
        )
    )


def match_purchases(events: DataFrame, horizon: int = PURCHASE_HORIZON) -> DataFrame:
    """Join each intent to all purchases for that user and product in the next ``horizon`` seconds.

    A matching purchase falls in the intent's ``horizon``-second period or the next one, which turns
    the range join into an equi-join. Events are deduplicated, so rows per join key are bounded by
    the period length in seconds. ``events`` may be a batch or streaming DataFrame.
    """

    def get_action_times(action: str, time_column: str) -> DataFrame:
        return (
            events.filter(is_action(action))
            .select(*USER_PRODUCT_KEY, F.col("timestamp_ts").alias(time_column))
            .dropDuplicates()
        )

    period = period_index("intent_at", horizon)
    intents = get_action_times(INTENT, "intent_at").withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    purchases = get_action_times(PURCHASE, "purchase_at").withColumn(
        "period", period_index("purchase_at", horizon)
    )
    delay = seconds_between("intent_at", "purchase_at")
    matches = intents.join(purchases, [*USER_PRODUCT_KEY, "period"]).filter(
        delay.between(0, horizon)
    )
    return matches.withColumn("seconds_between", delay).drop("period")
