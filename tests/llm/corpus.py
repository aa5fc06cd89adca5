"""Small test corpora and reference implementations of shared logic. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

# Column names that operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "found",
        "label",
        "size",
        "start",
        "length",
        "count",
        "key",
        "word",
        "shard",
    ),
    *(
        "anchor",
        "component",
        "digest",
        "id",
        "block",
        "host",
        "verdict",
        "part",
        "segment",
    ),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text, skewed towards low-numbered words."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def perturb_text(text: str, seed: int, fraction: float) -> str:
    """Replace approximately `fraction` of the words with random ones."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(10**6)}" if rng.random() < fraction else w
        for w in text.split()
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of document IDs and texts, plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
