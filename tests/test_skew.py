"""Tests for operator correctness under data skew (hot keys, large groups) and for query plan efficiency."""

import itertools
import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from brocante.graph.links import cached_graph
from brocante.operators import joins, ordering
from brocante.plans.registry import get_family_jobs
from brocante.scratch import get_checkpoint_folder
from tests.builders import table
from tests.compare import assert_same, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, eager_salting, how):
    keys = ["hot"] * 30 + [None] * 10 + ["unmatched"] * 10 + ["a", "b"]
    df = table(spark, "number int, key string", enumerate(keys))
    lookup_df = table(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert_same(
        joins.salted_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_salting_splits_hot_key_evenly(spark):
    df = spark.range(600_000).withColumn("key", F.greatest("id", F.lit(200_000)))
    hot_keys = joins.HotKeys.find(df, ["key"])
    counts_df = (
        hot_keys.scatter(df, ["key"]).groupBy(hot_keys.join_key(["key"])).count()
    )
    (salt_count,) = hot_keys.salts.values()
    assert salt_count >= 16
    assert counts_df.agg(F.max("count")).first()[0] < 1.2 * 200_000 / salt_count


def test_fanout_join_distributes_single_key_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=1).withColumn(
        "key", F.least("id", F.lit(0))
    )
    pairs_df = joins.fanout_join(df, df.toDF("other", "key"), ["key"], min_rows=100)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            pairs_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1000 * 1000
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        table(spark, "key string", [("k" * length,)]) for length in (10, 2000)
    )
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_totals_accumulate_across_blocks(spark, strictly_before):
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.randrange(-20, 20), rng.randrange(9)) for _ in range(80)
    ]
    result_df = ordering.with_running_aggregates(
        table(spark, "part string, place bigint, amount bigint", rows),
        "place",
        {"total": (F.sum, "amount")},
        ["part"],
        block_width=4,
        strictly_before=strictly_before,
    )
    assert result_df.count() == len(rows)
    for partition_key, position, _, total in collect_sorted_rows(result_df):
        frame_amounts = [
            amount
            for key, pos, amount in rows
            if key == partition_key and pos <= position - strictly_before
        ]
        assert total == (sum(frame_amounts) if frame_amounts else None)


def test_histogram_median_is_exact(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_WIDTH", 4)
    groups = {"even": [1, 1, 2, 9, 9, 30], "odd": [0, 5, 5, 5, 17], None: [3]}
    histogram = [
        (name, value, len(list(occurrences)))
        for name, values in groups.items()
        for value, occurrences in itertools.groupby(values)
    ]
    df = table(spark, "name string, value bigint, count bigint", histogram)
    assert set(
        collect_sorted_rows(ordering.histogram_median(df, "name", "value", "count"))
    ) == {
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("name", get_family_jobs("core"))
def test_core_jobs_scan_once_with_filters_pushed_down(spark, small_dir, plan_of, name):
    plan = plan_of(get_family_jobs("core")[name](spark, small_dir))
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert "landed_at" not in read_schema
    assert "In(action_type" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(("hub_degree", "shuffles_per_step"), [(3, 1), (30, 2)])
def test_graph_iterations_do_not_reshuffle_cached_edges(
    spark, plan_of, eager_salting, hub_degree, shuffles_per_step
):
    star_df = table(
        spark, "src string, dst string", [("hub", f"v{n}") for n in range(hub_degree)]
    )
    original_conf = spark.conf.getAll
    with cached_graph(star_df) as graph:
        state_df, shuffle_counts = graph.vertices, []
        for _ in range(3):
            state_df = graph.gather(state_df, degree=F.sum("degree"))
            plan = plan_of(state_df)
            shuffle_counts.append(plan.count(") Exchange"))
    assert plan.count(") InMemoryTableScan") == 3
    assert shuffle_counts[2] - shuffle_counts[1] == shuffles_per_step
    assert spark.conf.getAll == original_conf


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
