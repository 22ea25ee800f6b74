"""Reference SQL stating what the queries return, for DuckDB.

Each ``sql/<query>.sql`` file is one SELECT over views named after the
tables (``job_history``, ``failure_log``, ...), written from the rules
of the query rather than from the Spark code, so comparing the two
checks both formulations.  Parameters are the jobs' defaults.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
