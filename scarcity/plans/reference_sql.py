"""Reference SQL for the queries, as DuckDB-dialect text over the raw tables
``ndc_products``, ``shortage_notices`` and ``feed_envelopes``.

Each query is a ``.sql`` file in ``sql/``, named after the query, that continues
the shared ``WITH`` list in ``sql/enriched_shortages.sql`` (staged tables and the
enriched table). The tests run the Spark plans against this independent
statement of what each query returns.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "enriched_shortages"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(
        p.name[: -len(".sql")]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name != f"{_PREFIX}.sql"
    )


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    return _read(_PREFIX) + _read(name)
