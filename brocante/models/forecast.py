"""Hourly activity forecasts per category, based on daily and weekly seasonality."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.times import HOUR, period_index
from brocante.scratch import checkpointed

# Event count at which a category's own daily profile has the same weight as the market-wide profile.
SEASONALITY_PRIOR = 20_000

_HOURS_PER_WEEK = 7 * 24


def forecast_activity(
    events: DataFrame, train_start: datetime, start: datetime, end: datetime
) -> DataFrame:
    """Return the ``forecast`` and actual ``nb_events`` per category and hour from ``start`` until ``end``.

    Only events from ``train_start`` until ``start`` are used for training. The forecast is the
    product of the category's volume, its hour-of-day share and the market-wide weekend factor.
    The shares of small categories are smoothed toward the market-wide shares.
    """
    train_start_hour, start_hour, end_hour = (
        int(dt.timestamp()) // HOUR for dt in (train_start, start, end)
    )
    if start_hour - train_start_hour < 24 or end_hour <= start_hour:
        raise ValueError("a forecast needs a day to learn from and an hour to predict")
    hour, count = F.col("hour"), F.col("nb_events")
    hourly = checkpointed(
        events.select("product_cat", period_index("timestamp_ts", HOUR).alias("hour"))
        .filter(
            F.col("product_cat").isNotNull()
            & hour.between(train_start_hour, end_hour - 1)
        )
        .groupBy("product_cat", "hour")
        .agg(F.count("*").alias("nb_events"))
    )
    training = hourly.filter(hour < start_hour)
    # Safe to collect: at most one row per hour of the week, regardless of event volume.
    market_counts = Counter(
        dict(
            training.groupBy(F.pmod(hour, _HOURS_PER_WEEK)).agg(F.sum(count)).collect()
        )
    )
    shares, factors = _estimate_seasonality(
        market_counts, range(train_start_hour, start_hour)
    )

    by_hour_of_day = [
        F.sum(F.when(F.pmod(hour, 24) == n, count).otherwise(0)) for n in range(24)
    ]
    daily_profiles = training.groupBy("product_cat").agg(
        F.sum(count).alias("volume"), F.array(*by_hour_of_day).alias("rhythm")
    )
    hour_of_day = F.pmod(hour, 24)
    hour_of_week = F.pmod(hour, _HOURS_PER_WEEK)
    volume = F.col("volume")
    prior_count = SEASONALITY_PRIOR * F.lit(shares)[hour_of_day]
    share = (F.col("rhythm")[hour_of_day] + prior_count) / (volume + SEASONALITY_PRIOR)
    return (
        daily_profiles.withColumn(
            "hour", F.explode(F.sequence(F.lit(start_hour), F.lit(end_hour - 1)))
        )
        .join(hourly, ["product_cat", "hour"], "left")
        .select(
            "product_cat",
            F.timestamp_seconds(hour.cast("bigint") * HOUR).alias("hour_start"),
            F.zeroifnull(count).alias("nb_events"),
            (volume * share * F.lit(factors)[hour_of_week]).alias("forecast"),
        )
    )


def _estimate_seasonality(
    market_counts: Counter, training_hours: range
) -> tuple[list[float], list[float]]:
    """Estimate hour-of-day shares and hour-of-week factors from event counts per hour of the week.

    A factor scales an hour-of-day total over all ``training_hours`` to a forecast for a single hour.
    """

    def get_hourly_rate(weekend: bool) -> float | None:
        hours = sum(_is_weekend(hour) == weekend for hour in training_hours)
        events = sum(
            count
            for hour, count in market_counts.items()
            if _is_weekend(hour) == weekend
        )
        return (events + 1) / hours if hours else None

    weekend_rate = get_hourly_rate(True)
    weekday_rate = get_hourly_rate(False)
    weekend_factor = (
        weekend_rate / weekday_rate if weekend_rate and weekday_rate else 1.0
    )
    weights = [
        weekend_factor if _is_weekend(hour) else 1.0 for hour in range(_HOURS_PER_WEEK)
    ]
    exposure = Counter()
    for hour in training_hours:
        exposure[hour % 24] += weights[hour % _HOURS_PER_WEEK]
    total = max(market_counts.total(), 1)
    shares = [
        sum(market_counts[hour] for hour in range(n, _HOURS_PER_WEEK, 24)) / total
        for n in range(24)
    ]
    return shares, [
        weights[hour] / exposure[hour % 24] for hour in range(_HOURS_PER_WEEK)
    ]


def _is_weekend(hours_since_epoch: int) -> bool:
    return datetime.fromtimestamp(hours_since_epoch * HOUR, timezone.utc).weekday() >= 5
