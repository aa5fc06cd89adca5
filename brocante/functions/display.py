"""KPI formatting and node and edge styling for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brocante.functions.columns import translate
from brocante.functions.measures import finite_or_null

# Node colors by vertex type, edge colors by relationship, and the fallback color.
NODE_COLORS = {"USER": "#4C78A8", "SELLER": "#F58518", "PRODUCT": "#54A24B"}
EDGE_COLORS = {
    "AIME": "#8ECAE6",
    "VOUT": "#FFB703",
    "ACHAT": "#D62828",
    "PROPOSE": "#6A4C93",
}
DEFAULT_COLOR = "#999999"

# Marker sizes by vertex type, and the fallback size.
NODE_SIZES = {"PRODUCT": 22, "SELLER": 18}
DEFAULT_NODE_SIZE = 14


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with zero for display."""
    return F.zeroifnull(finite_or_null(value))


def format_kpi(name: str) -> Column:
    """Format a KPI column: ``12 345`` for a count and ``1 234.50 €`` for revenue."""
    decimals, unit = (2, " €") if name == "revenue" else (0, "")
    formatted = F.format_number(finite_or_zero(F.col(name)), decimals)
    return F.concat(F.translate(formatted, ",", " "), F.lit(unit))


def node_style() -> dict[str, Column]:
    """Derive ``color``, ``size`` and ``hover`` columns from ``id``, ``type`` and ``label``."""
    return {
        "color": translate(F.col("type"), NODE_COLORS, DEFAULT_COLOR),
        "size": translate(F.col("type"), NODE_SIZES, DEFAULT_NODE_SIZE),
        "hover": F.format_string(
            "<b>%s</b><br>ID: %s<br>Type: %s", "label", "id", "type"
        ),
    }


def edge_style() -> dict[str, Column]:
    """Derive ``color`` and ``hover`` columns from ``src``, ``dst`` and ``relationship``."""
    return {
        "color": translate(F.col("relationship"), EDGE_COLORS, DEFAULT_COLOR),
        "hover": F.format_string("%s → %s<br>%s", "src", "dst", "relationship"),
    }
