"""DuckDB statements that state what a query returns, used to check the Spark jobs.

Each ``NAME.sql`` file is one SELECT over the raw tables registered as views under
their own names (raw_customers, customer_feed, raw_orders, exchange_rates).
"""

from __future__ import annotations

from importlib import resources


def statements_in(package: str) -> dict[str, str]:
    """Every ``NAME.sql`` file of ``package``, keyed by NAME."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def oracle_statements() -> dict[str, str]:
    """Statements for the cleaning, audit and report queries and for the publishing jobs."""
    return {**statements_in(__name__), **statements_in("clvforge.plans.sql")}
