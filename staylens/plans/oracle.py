"""DuckDB SQL stating what each query returns, for checking the Spark plans.

The SQL reads views named after the tables (``stay_events``,
``stay_event_lines``, ``run_requests``, ``tracked_events``). Each statement lives in
one file beside the plans, named for what it computes.
"""

from __future__ import annotations

from importlib import resources


def sql(name: str) -> str:
    """The SQL statement ``<name>.sql``."""
    return resources.files("staylens.plans").joinpath(f"{name}.sql").read_text()
