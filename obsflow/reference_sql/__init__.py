"""DuckDB SQL stating what several queries return, over views named after the tables.

Each ``<query>.sql`` file is an independent statement of a query's result, used to
test the Spark implementation; none of it runs in the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
