"""Tests that models shuffle arrays rather than one row per element. The events are synthetic."""

import random

import pytest

from brocante.models.categories import predict_categories
from brocante.session import overrides
from tests.builders import make_clean_events_df, make_event, table
from tests.compare import collect_sorted_rows
from tests.metrics import measured

RNG = random.Random(7)
INTERACTIONS = [
    (f"u{user}", f"p{product}")
    for user in range(300)
    for product in RNG.sample(range(120), 20)
]


@pytest.fixture
def events(spark):
    """Yield events in a session that forces multi-partition shuffle joins to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with overrides(spark, conf):
        yield make_clean_events_df(
            spark,
            [
                make_event(n, user_id=user, product_id=p)
                for n, (user, p) in enumerate(INTERACTIONS)
            ],
        )


def test_exploded_votes_are_aggregated_before_shuffle(spark, events):
    listings_df = table(
        spark,
        "product_id string, product_cat string",
        [(f"p{n}", f"c{n % 60}") for n in range(120)],
    )
    with measured(spark) as metrics:
        assert (
            len(
                collect_sorted_rows(
                    predict_categories(
                        events, listings_df, listings_df.select("product_cat")
                    )
                )
            )
            == 120
        )
    assert metrics.shuffled < 8 * len(INTERACTIONS)
