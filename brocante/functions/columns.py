"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: Mapping[str, Any]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals.

    A union of projections would give the same rows but scan its input once per branch.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def evaluate_once(expression: Column) -> Column:
    """Prevent predicate pushdown from evaluating an expensive expression twice.

    Spark pushes a filter below a projection by inlining the projected expression. It does not
    push a filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(expression))


def translate(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a value in a small mapping of literals, falling back to ``default``."""
    matches = [F.when(value == key, result) for key, result in mapping.items()]
    return F.coalesce(*matches, F.lit(default))


def position_in_order(value: Column, order: Iterable[str]) -> Column:
    """Return the zero-based index of a value in ``order``; unlisted values and nulls sort last."""
    positions = {item: index for index, item in enumerate(order)}
    return translate(value, positions, len(positions))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across task retries regardless of row order.
    """
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in names]
