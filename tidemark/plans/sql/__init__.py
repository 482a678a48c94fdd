"""Reference SQL stating what the retail queries return, for testing them against an
independent engine. Each file holds the final SELECT of one query; the shared table
definitions in ``retail_tables.sql`` are put in front of it. The SQL runs over views
named orders_source, customers_cdf and quality_rules."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The full statement of query ``name``: the shared definitions plus its SELECT."""
    folder = resources.files(__name__)
    shared = folder.joinpath("retail_tables.sql").read_text(encoding="utf-8")
    body = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared.rstrip()}\n{body.strip()}\n"


def available() -> list[str]:
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != "retail_tables.sql")
