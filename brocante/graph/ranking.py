"""Link analysis algorithms: PageRank, personalized PageRank and HITS."""

from __future__ import annotations

from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brocante.functions.measures import is_action
from brocante.graph.blocks import Block, block_graph
from brocante.graph.links import STEPS_PER_CHECKPOINT, Arcs, cached_arcs, planned_for
from brocante.schema import PURCHASE, SELLER
from brocante.scratch import checkpointed, materialize_to_parquet
from brocante.session import in_own_session

ITERATIONS = 20
DAMPING = 0.85


@in_own_session
def pagerank(
    links: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each vertex's ``degree`` and PageRank ``score``. Scores sum to 1."""
    with block_graph(links) as graph:
        num_vertices, num_isolated = graph.vertices.agg(
            F.count("*"), F.count_if(F.col("degree") == 0)
        ).first()
        num_vertices = max(num_vertices, 1)
        # Isolated vertices all have this score and redistribute it uniformly, so no scan of them is needed.
        base_score = 1 / num_vertices
        contributions = graph.state_of(base_score / _out_degree())
        for _ in range(iterations):
            base_score = (
                1 - damping + damping * num_isolated * base_score
            ) / num_vertices
            contributions = graph.step(
                contributions,
                partial(_compute_contributions, restart=base_score, damping=damping),
            )
        return graph.rows(contributions, "share").select(
            "id", "degree", (F.col("share") * _out_degree()).alias("score")
        )


@in_own_session
def seed_affinity(
    links: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Score each vertex's proximity to the ids in ``seeds`` using personalized PageRank."""
    seeds = checkpointed(seeds.toDF("id").distinct().withColumn("is_seed", F.lit(True)))
    weight = 1 / max(seeds.count(), 1)

    def propagate_scores(block: Block) -> np.ndarray:
        is_seed = block.values[1]
        return np.stack(
            [
                _compute_contributions(
                    block, (1 - damping) * weight * is_seed, damping
                ),
                is_seed,
            ]
        )

    with block_graph(links) as graph:
        seed_flag = F.col("is_seed").isNotNull().cast("double")
        state = graph.state_of(
            weight * seed_flag / _out_degree(),
            seed_flag,
            vertices=graph.vertices.join(seeds, "id", "left"),
        )
        for _ in range(iterations):
            state = graph.step(state, propagate_scores, outgoing=itemgetter(0))
        contributions = graph.rows(state, "share", "is_seed")
    return contributions.select(
        "id",
        F.col("is_seed").cast("boolean"),
        (F.col("share") * _out_degree()).alias("score"),
    )


@in_own_session
def hubs_and_authorities(events: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute HITS scores on the buyer-seller purchase graph. Scores sum to 1 within each role.

    The updates are linear, so normalizing once at the end is equivalent to normalizing every
    iteration. Intermediate normalization only prevents the scores from overflowing a double.
    """
    if iterations < 1:
        raise ValueError("sellers have no score before the first iteration")
    pairs = materialize_to_parquet(
        events.filter(is_action(PURCHASE)).select("user_id", "seller_id").distinct()
    )
    with (
        planned_for(pairs),
        cached_arcs(pairs.toDF("id", "neighbor")) as to_sellers,
        cached_arcs(pairs.toDF("neighbor", "id")) as to_buyers,
    ):
        seller_scores = to_buyers.rows.groupBy("id").agg(
            F.count("*").cast("double").alias("score")
        )
        for iteration in range(1, iterations):
            seller_scores = _sum_neighbor_scores(
                to_sellers, _sum_neighbor_scores(to_buyers, seller_scores)
            )
            if iteration % STEPS_PER_CHECKPOINT == 0:
                seller_scores = _normalize_scores(seller_scores)
        seller_scores = _normalize_scores(seller_scores)
        buyer_scores = _normalize_scores(_sum_neighbor_scores(to_buyers, seller_scores))
    return buyer_scores.select(F.lit("BUYER").alias("role"), "*").unionByName(
        seller_scores.select(F.lit(SELLER).alias("role"), "*")
    )


def _out_degree() -> Column:
    """Return the divisor for a vertex's score: its degree, or 1 if it is isolated."""
    return F.greatest("degree", F.lit(1))


def _compute_contributions(
    block: Block, restart: np.ndarray | float, damping: float
) -> np.ndarray:
    """Compute each vertex's outgoing contribution per link from its incoming contributions."""
    return (restart + damping * block.neighbor_sums()) / np.maximum(block.degrees, 1)


def _sum_neighbor_scores(arcs: Arcs, scores: DataFrame) -> DataFrame:
    return arcs.gather(scores, score=F.sum("score"))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = checkpointed(scores)
    (total,) = scores.agg(F.sum("score")).first()
    return scores.withColumn("score", F.col("score") / (total or 1.0))
