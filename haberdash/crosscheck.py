"""Reference SQL queries for validating job results with DuckDB.

Each package keeps its queries in an `sql` folder, one file per job. They run against views named
after the shop's tables and can reference the shared statements below, which are inlined as CTEs.
"""

import re
from pathlib import Path

from haberdash.jobs import all_jobs

SHARED_STATEMENTS = (
    "json_variants",
    "checked_carts",
    "lines_with_products",
    "sellable_catalog",
    "webhook_deliveries",
    "webhook_events",
)


def load_statement(name: str) -> str:
    """Load the query in `<name>.sql`, prepending the shared statements it uses as CTEs."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    query = path.read_text(encoding="utf-8")
    dependencies = [
        cte_name
        for cte_name in SHARED_STATEMENTS
        if re.search(rf"\b{cte_name}\b", query)
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_statement(cte_name)})" for cte_name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"


def list_checked_jobs() -> list[str]:
    """List the jobs whose result is reproduced exactly by a reference query of the same name."""
    names = (path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))
    return sorted(name for name in names if name in all_jobs())
