"""Reference SQL (DuckDB dialect) stating what several operators return.

The statements read the delivered tables as views under their own names
(trip_records, landing_files, raw_lake).  Shared steps are named views inside
a WITH clause: `typed_trips` (typed lines with their first failed rule) and
`silver_trips` (the deduplicated valid trips).  Tests run these statements
in DuckDB and compare the results with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared views and the views each one reads.
SHARED_VIEWS = {
    "lake_lines": (),
    "typed_trips": (),
    "silver_trips": ("typed_trips",),
    "line_outcomes": ("typed_trips", "silver_trips"),
}
# Statements whose typed lines come from another view than trip_records.
LINE_SOURCE = {"lake_revenue_by_period": "lake_lines"}


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needed(body: str) -> list[str]:
    found: list[str] = []

    def visit(view: str) -> None:
        for dep in SHARED_VIEWS[view]:
            visit(dep)
        if view not in found:
            found.append(view)

    for view in SHARED_VIEWS:
        if view in body:
            visit(view)
    return found


def statement(name: str) -> str:
    """A self-contained DuckDB statement for `name`, with the shared views it uses."""
    body = _strip_comments(sql_text(name))
    views = _needed(body)
    source = LINE_SOURCE.get(name)
    if source:
        views = [source] + [v for v in views if v != source]
    if not views:
        return body
    ctes = []
    for view in views:
        text = _strip_comments(sql_text(view))
        if view == "typed_trips" and source:
            text = text.replace("FROM trip_records", f"FROM {source}")
        ctes.append(f"{view} AS (\n{text}\n)")
    lead = body.lstrip()
    if lead[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + lead[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_VIEWS)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
