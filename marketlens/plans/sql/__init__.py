"""Reference SQL (DuckDB dialect) stating what several reports return.

Each file is named for the report it states and reads the raw tables as views
named ``adjusted_prices``, ``fundamentals`` and ``securities``. The statements are
written in a deliberately different shape from the Spark plans (joins and unions
where the library uses aggregates, windows and explodes), so a match checks the
rewrite as well as the result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
