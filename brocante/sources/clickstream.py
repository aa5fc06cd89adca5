"""Build marketplace events from an external clickstream and its lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from brocante.functions.columns import evaluate_once, translate
from brocante.functions.times import format_event_time, to_utc_ntz
from brocante.operators.joins import HotKeys, salted_join
from brocante.schema import INTENT, LIKE, PURCHASE

# Maps click event types to marketplace action types.
CLICK_ACTIONS = {"view": LIKE, "click": INTENT, "purchase": PURCHASE}

# Formats of user, product and seller ids.
USER_ID_FORMAT = "usr_%04d"
PRODUCT_ID_FORMAT = "prod_%05d"
SELLER_ID_FORMAT = "sel_%04d"


def clicks_to_events(
    clicks: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    parts: DataFrame,
    line_items: DataFrame,
) -> DataFrame:
    """Convert each click to an event. Unmatched lookups yield null fields and drop no rows.

    The product key is field ``k`` of the click's JSON ``props``, and the seller is the lowest
    supplier key that has shipped it. The lookup tables are pre-joined, so the clickstream needs
    only two joins, both salted to handle skewed user and product keys, including null.
    """
    cities = customers.join(
        nations, F.col("c_nationkey") == F.col("n_nationkey")
    ).select(F.col("c_custkey").alias("user_id"), "n_name")
    sellers = line_items.groupBy(F.col("l_partkey").alias("part")).agg(
        F.min("l_suppkey").alias("supplier")
    )
    products = parts.select(F.col("p_partkey").alias("part"), "p_type").join(
        sellers, "part", "full"
    )
    has_timezone = isinstance(clicks.schema["ts"].dataType, TimestampType)
    with_part = clicks.withColumn(
        "part", evaluate_once(_parse_product_key(F.col("props")))
    )
    with_city = salted_join(
        with_part, cities, "user_id", "left", HotKeys.find(clicks, ["user_id"])
    )
    return salted_join(
        with_city, products, "part", "left", HotKeys.find(with_part, ["part"])
    ).select(
        format_event_time(to_utc_ntz("ts") if has_timezone else F.col("ts")).alias(
            "timestamp"
        ),
        _format_id(USER_ID_FORMAT, "user_id").alias("user_id"),
        F.col("n_name").alias("user_city"),
        _format_id(PRODUCT_ID_FORMAT, "part").alias("product_id"),
        F.col("p_type").alias("product_cat"),
        _format_id(SELLER_ID_FORMAT, "supplier").alias("seller_id"),
        translate(F.col("event_type"), CLICK_ACTIONS, F.upper("event_type")).alias(
            "action_type"
        ),
        F.col("value").alias("price"),
    )


def _parse_product_key(props: Column) -> Column:
    """Extract integer ``k`` from a JSON object. Spark ignores trailing text unless it is wrapped in an array."""
    json_array = F.try_parse_json(F.concat(F.lit("["), props, F.lit("]")))
    is_single_value = F.size(json_array.try_cast("array<variant>")) == 1
    is_object = is_single_value & F.btrim(props, F.lit(" \t\r\n")).endswith("}")
    return F.when(is_object, F.from_json(props, "k bigint")["k"])


def _format_id(id_format: str, key_column: str) -> Column:
    return F.when(F.col(key_column).isNotNull(), F.format_string(id_format, key_column))
