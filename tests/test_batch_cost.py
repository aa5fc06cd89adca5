"""Check that the number of rows a small micro-batch reads does not scale with history size."""

import pytest

from brocante.functions.times import DAY
from brocante.schema import ACTIONS
from brocante.streaming import events, graph, intents, products, users
from tests.builders import make_event, write_feed_file
from tests.metrics import measured
from tests.installation import InstallationFolders

JOBS = [
    graph.graph_job(),
    events.dedup_job(),
    products.trending_job(),
    users.session_job(),
    users.burst_job(),
    intents.match_job(),
    intents.abandonment_job(wait=1800),
]


def generate_events(seconds):
    return [
        make_event(n, ACTIONS[n % 3], user_id=f"u{n // 7}", product_id=f"p{n // 2}")
        for n in seconds
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_batch_reads_similar_row_count_with_10x_history(spark, tmp_path, job):
    rows_read = []
    for history_size in (8_000, 80_000):
        site = InstallationFolders.under(spark, tmp_path / str(history_size))
        write_feed_file(
            site.feed, *generate_events(range(DAY // 2 - history_size, DAY // 2))
        )
        job.catch_up(site.stream(), site.folders)
        write_feed_file(
            site.feed,
            *generate_events(range(DAY // 2 - 50, DAY // 2 + 200)),
            *generate_events([DAY // 2 - 4000]),
        )
        with measured(spark) as metrics:
            job.catch_up(site.stream(), site.folders)
        rows_read.append(metrics.read)
    assert 250 < rows_read[1] < 2 * rows_read[0]
