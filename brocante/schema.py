"""Marketplace domain constants and schemas for the main tables."""

# Action codes in the feed: a user likes a product, shows intent to buy it, or buys it.
LIKE = "AIME"
INTENT = "VOUT"
PURCHASE = "ACHAT"
ACTIONS = (LIKE, INTENT, PURCHASE)

# Relationship of a seller to a product they offer.
OFFER = "PROPOSE"
RELATIONSHIP_PRECEDENCE = (PURCHASE, INTENT, LIKE, OFFER)

# Vertex types and their ID fields. An ID seen in several roles gets the first matching type listed.
USER = "USER"
PRODUCT = "PRODUCT"
SELLER = "SELLER"
ROLE_FIELDS = {USER: "user_id", PRODUCT: "product_id", SELLER: "seller_id"}

# KPI column holding the distinct ID count for each role.
UNIQUE_COUNT_COLUMNS = {
    USER: "unique_users",
    PRODUCT: "unique_products",
    SELLER: "unique_sellers",
}
ADDITIVE_KPIS = ("total_events", "total_achats", "revenue")
KPI_NAMES = (*ADDITIVE_KPIS, *UNIQUE_COUNT_COLUMNS.values())

EVENT_DETAILS_SCHEMA = (
    "user_id string, user_city string, product_id string, product_cat string, "
    "seller_id string, action_type string, price double"
)
EVENT_SCHEMA = f"timestamp string, {EVENT_DETAILS_SCHEMA}"
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, nb_events bigint, nb_aime bigint, "
    "nb_vout bigint, nb_achat bigint, revenue double"
)
VERTEX_SCHEMA = "id string, type string, label string"
EDGE_SCHEMA = "src string, dst string, relationship string"
KPI_SCHEMA = (
    "total_events bigint, total_achats bigint, revenue double, "
    "unique_users bigint, unique_products bigint, unique_sellers bigint"
)

# Alternative names for output tables, where they exist.
TABLE_ALIASES = {
    "vertices": "graph_vertices",
    "edges": "graph_edges",
    "kpis": "dashboard_kpis",
}


def folder_names(table: str) -> list[str]:
    """Return the candidate folder names for an output table in lookup order."""
    return [TABLE_ALIASES[table], table] if table in TABLE_ALIASES else [table]


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column names to types."""
    return dict(field.split() for field in schema.split(","))


EVENT_COLUMNS = tuple(parse_column_types(EVENT_SCHEMA))
VERTEX_COLUMNS = tuple(parse_column_types(VERTEX_SCHEMA))
EDGE_COLUMNS = tuple(parse_column_types(EDGE_SCHEMA))
WINDOW_COLUMNS = tuple(parse_column_types(WINDOW_SCHEMA))
WINDOW_KEY = ("window_start", "window_end")
USER_PRODUCT_KEY = ("user_id", "product_id")
