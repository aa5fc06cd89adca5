"""Running totals, ranks and medians that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brocante.scratch import checkpointed

BLOCK_WIDTH = 1 << 16

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    rows: DataFrame,
    order: str,
    totals: Mapping[str, tuple[Aggregate, str]],
    by: Sequence[str] = (),
    block_width: Column | int | None = None,
    strictly_before: bool = False,
) -> DataFrame:
    """Add running aggregates within each ``by`` group, ordered by a non-null integer column.

    ``totals`` maps each output column to an aggregate function and its input column. The function must
    be able to merge its own partial results, like sum, max and xor. Rows tied on ``order`` get the same
    totals, which include all tied rows, or none of them if ``strictly_before`` is set.

    The ``order`` range is split into blocks that are scanned in parallel. Each block starts from a carry
    row that aggregates the preceding blocks, so only one row per block is processed sequentially.
    ``rows`` is read twice.
    """
    width = F.lit(BLOCK_WIDTH if block_width is None else block_width)
    rows = rows.withColumn("block", F.call_function("div", F.col(order), width))
    carry_window = (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        rows.groupBy(*by, "block")
        .agg(*[agg_func(source).alias(source) for agg_func, source in totals.values()])
        .withColumns(
            {
                source: agg_func(source).over(carry_window)
                for agg_func, source in totals.values()
            }
        )
    )
    running_window = (
        Window.partitionBy(*by, "block")
        .orderBy(F.asc_nulls_first(order))
        .rangeBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
    )
    running_aggs = {
        name: agg_func(source).over(running_window)
        for name, (agg_func, source) in totals.items()
    }
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(running_aggs)
        .filter(F.col(order).isNotNull())
        .drop("block")
    )


def with_position(
    rows: DataFrame,
    order: str,
    by: Sequence[str] = (),
    block_width: Column | int | None = None,
) -> DataFrame:
    """Add a 1-based ``position``, ordered by an integer column that is unique within each group."""
    rows_with_ones = rows.withColumn("position", F.lit(1).cast("bigint"))
    return with_running_aggregates(
        rows_with_ones, order, {"position": (F.sum, "position")}, by, block_width
    )


def with_sort_key(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a unique, increasing id (with gaps) that follows a total order, and checkpoint the result."""
    return checkpointed(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``count`` rows per task before the shuffle, so a large group is
    never sent to a single task in full. This optimization applies to counts up to 1,000.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def top_n_rows(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(position.alias("position"), "*")


def histogram_median(
    histogram: DataFrame, by: str, value: str, count: str
) -> DataFrame:
    """Compute each group's ``total`` count and exact ``median`` from a histogram of integer values."""
    totals = histogram.groupBy(F.col(by).alias("group")).agg(
        F.sum(count).alias("total")
    )
    twice_cumulative_count = 2 * F.col("reached")
    total = F.col("total")
    lower_median = F.min(F.when(twice_cumulative_count >= total, F.col(value)))
    upper_median = F.min(F.when(twice_cumulative_count > total, F.col(value)))
    return (
        with_running_aggregates(histogram, value, {"reached": (F.sum, count)}, [by])
        .join(totals, F.col(by).eqNullSafe(F.col("group")))
        .groupBy(by, "total")
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )
