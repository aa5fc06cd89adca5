"""Streaming tables of converted and abandoned purchase intents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import count_action, is_action
from brocante.functions.times import HOUR, floor_time, shift_time
from brocante.operators.events import clean_events
from brocante.operators.incremental import prune_by_time_ranges, looked_up
from brocante.operators.versions import keep_latest_by_key
from brocante.operators.visits import PURCHASE_HORIZON, match_purchases
from brocante.schema import INTENT, LIKE, USER_PRODUCT_KEY, PURCHASE
from brocante.sources.store import Batch, Table
from brocante.streaming.jobs import ROCKSDB_STATE_SETTINGS, TableJob

MATCHES = Table(
    "intent_purchases",
    "user_id string, product_id string, intent_at timestamp, purchase_at timestamp, seconds_between bigint",
)
# User-product pairs whose latest intent was not yet due at their last update, stored by intent hour.
PENDING_INTENTS = Table(
    "waiting_intents",
    "user_id string, product_id string, hour timestamp, intent_at timestamp, nb_intents bigint, deleted boolean",
    fold=keep_latest_by_key(*USER_PRODUCT_KEY),
    day_of="hour",
)
EVENT_TIME_CLOCK = Table("intent_clock", "newest_second bigint", whole=True)
ABANDONED_INTENTS = Table(
    "abandoned_intents",
    "user_id string, product_id string, intent_at timestamp, due_at timestamp, nb_intents bigint, deleted boolean",
    fold=keep_latest_by_key(*USER_PRODUCT_KEY),
)


def match_job(horizon: int = PURCHASE_HORIZON) -> TableJob:
    """Join each intent to every purchase up to ``horizon`` seconds later and append to `MATCHES`.

    Each match is written once, by the batch in which the second of its two events arrives. Both
    sides are buffered in Spark's keyed state with no watermark, since lateness is unbounded.
    """
    return TableJob(
        "matches",
        lambda events: match_purchases(clean_events(events), horizon),
        lambda matches, batch: batch.write(MATCHES, matches),
        settings=ROCKSDB_STATE_SETTINGS,
    )


def abandonment_job(wait: int = PURCHASE_HORIZON) -> TableJob:
    """Maintain `ABANDONED_INTENTS`: pairs with no purchase ``wait`` seconds after their latest intent.

    Spark's keyed state tracks each user-product pair. The clock is the maximum event time seen. Each
    batch evaluates the pairs it updates and those in `PENDING_INTENTS` that become due as the clock advances.
    """

    def is_due(time_col: str, clock: int | None) -> Column:
        return (F.unix_seconds(time_col) + wait <= F.lit(clock)).eqNullSafe(True)

    def read_newly_due_intents(
        batch: Batch, old_clock: int, new_clock: int
    ) -> DataFrame:
        def filter_candidate_versions(stored: DataFrame) -> DataFrame:
            recent = prune_by_time_ranges(
                stored, "hour", [(old_clock - wait - HOUR, old_clock)]
            ).filter(~is_due("intent_at", old_clock))
            due = prune_by_time_ranges(
                recent, "hour", [(old_clock - wait - HOUR, new_clock - wait)]
            ).filter(is_due("intent_at", new_clock))
            return looked_up(
                recent, batch.cache(due.select(*USER_PRODUCT_KEY).distinct())
            )

        return batch.store.read(PENDING_INTENTS, filter_candidate_versions).filter(
            is_due("intent_at", new_clock)
        )

    def update(intent_state: DataFrame, batch: Batch) -> None:
        old_clock, new_clock = _advance_clock(batch.cache(intent_state), batch)
        changed = intent_state.filter(F.col("nb_intents") > 0)
        batch.write(
            PENDING_INTENTS,
            changed.filter(~is_due("intent_at", new_clock)).withColumn(
                "hour", floor_time("intent_at", HOUR)
            ),
        )
        candidates = changed.filter(is_due("first_intent_at", new_clock))
        if old_clock is not None and new_clock > old_clock:
            unchanged = read_newly_due_intents(batch, old_clock, new_clock).join(
                changed, list(USER_PRODUCT_KEY), "left_anti"
            )
            candidates = candidates.unionByName(
                unchanged.withColumn("deleted", F.lit(False)), allowMissingColumns=True
            )
        status_cols = {
            "due_at": shift_time("intent_at", wait),
            "deleted": F.col("deleted") | ~is_due("intent_at", new_clock),
        }
        batch.write(ABANDONED_INTENTS, candidates.withColumns(status_cols))

    return TableJob(
        "abandonment", _aggregate_intent_state, update, "update", ROCKSDB_STATE_SETTINGS
    )


def _aggregate_intent_state(events: DataFrame) -> DataFrame:
    """Aggregate intents per user-product pair, setting ``deleted`` if a purchase followed.

    Likes are grouped under a single null key and only serve to advance the event-time clock.
    """
    key_cols = [
        F.when(~is_action(LIKE), F.col(name)).alias(name) for name in USER_PRODUCT_KEY
    ]
    intent_ts, purchase_ts = (
        F.when(is_action(action), F.col("timestamp_ts"))
        for action in (INTENT, PURCHASE)
    )
    return (
        clean_events(events)
        .select(*key_cols, "action_type", "timestamp_ts")
        .dropDuplicates()
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.min(intent_ts).alias("first_intent_at"),
            F.max(intent_ts).alias("intent_at"),
            count_action(INTENT).alias("nb_intents"),
            (F.max(purchase_ts) >= F.max(intent_ts)).eqNullSafe(True).alias("deleted"),
            F.max(F.unix_seconds("timestamp_ts")).alias("newest_second"),
        )
    )


def _advance_clock(
    intent_state: DataFrame, batch: Batch
) -> tuple[int | None, int | None]:
    """Persist the maximum event time and return its values before and after the batch, in epoch seconds."""
    previous = batch.store.read(EVENT_TIME_CLOCK)
    max_event_time = F.max("newest_second").alias("newest_second")
    current = batch.write(
        EVENT_TIME_CLOCK,
        intent_state.select("newest_second").unionByName(previous).agg(max_event_time),
    )
    return previous.agg(max_event_time).first()[0], current.first()[0]
