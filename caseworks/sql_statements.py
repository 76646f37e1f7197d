"""SQL statements (DuckDB dialect) of query results, over the input tables as views.

They restate the cleaning rules and metric definitions independently of the
DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def cleaned_requests_sql() -> str:
    return _read("caseworks.operators", "cleaned_requests.sql")


def with_requests(body: str) -> str:
    """A metric statement over the cleaned requests, given as the CTE ``requests``."""
    return f"WITH requests AS (\n{cleaned_requests_sql()}\n)\n{body}"


def statements() -> dict[str, str]:
    from caseworks.plans import sql_metrics

    return {name: with_requests(body) for name, body in sql_metrics.METRIC_SQL.items()}
