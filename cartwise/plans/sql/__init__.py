"""Reference SQL for the reports, written in the plain long-hand form
(lags, self-joins, exact sub-selects) over views named basket_lines,
product_catalog and promo_calendar. The tests run it in DuckDB and compare
it with the Spark operators, which use faster equivalent plans."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query `name`.sql."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
