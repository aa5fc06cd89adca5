"""DuckDB reference queries that define expected job results independently of the Spark code."""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEW_PATHS = {path.stem: path for path in (_PLANS_DIR / "views").glob("*.sql")}


def load_sql_definitions(root: Path = _PLANS_DIR) -> dict[str, str]:
    """Load the ``.sql`` files in the packages under ``root`` as standalone queries, keyed by job name."""
    paths = [
        path
        for path in sorted(root.glob("*/*.sql"))
        if path not in _VIEW_PATHS.values()
    ]
    return {
        path.stem: prepend_views(path.read_text(encoding="utf-8")) for path in paths
    }


def prepend_views(query: str) -> str:
    """Prepend a CTE for each shared view the query depends on, such as ``clean_events``."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the views a query reads, directly or transitively, in dependency order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _VIEW_PATHS and name not in dependencies:
            view_sql = _VIEW_PATHS[name].read_text(encoding="utf-8")
            dependencies |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return dependencies
