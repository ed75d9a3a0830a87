"""Reference SQL for the reports, in DuckDB dialect, over the exports as views by table name.

Each file states what one report returns as a direct, unoptimised statement (correlated
``EXISTS`` over all pairs, window functions over whole histories). Tests run the statement and
the Spark plan on the same tables and compare the rows. A first line ``-- Uses: a, b`` makes the
results of other reports available to a statement under their names.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- Uses: "


def names() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference statement of one report."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first = text.partition("\n")[0]
    if not first.startswith(_USES):
        return text
    used = first.removeprefix(_USES).split(", ")
    parts = ",\n".join(f"{other} AS (\n{reference_sql(other)}\n)" for other in used)
    return f"WITH {parts}\nSELECT * FROM (\n{text}\n)"
