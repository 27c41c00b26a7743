"""DuckDB SQL stating the expected result of the jobs whose output their input fixes.

Each ``<job>.sql`` file beside this module is a test oracle for the job of the same name in
:mod:`recforge.plans.queries`, written over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its oracle SQL text."""
    out = {}
    for entry in resources.files("recforge.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
