"""Every query with reference SQL returns exactly what the SQL returns.

The SQL states each query's rules independently of the Spark plan; both
run over the same export (the smallest scale, and a copy with NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from jobwatch.plans import alerts, analytics, backups, monitor, quality, storage, streams
from jobwatch.plans.oracle import oracle_queries
from tests.rows import duckdb_over, duckdb_rows, spark_rows

MODULES = [monitor, alerts, analytics, backups, quality, storage, streams]
RENAMED = {"read_job_sources": monitor.read_job_sources_table,
           "read_backup_manifests": backups.read_backup_manifests_table}


def job_for(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


SQL = oracle_queries()


@pytest.fixture(scope="module")
def connections(small, odd):
    return {"small": (small, duckdb_over(small)), "odd": (odd, duckdb_over(odd))}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, connections, name, which):
    folder, con = connections[which]
    result = job_for(name)(spark, folder)
    columns, expected = duckdb_rows(con, SQL[name])
    assert result.columns == columns
    assert spark_rows(result) == expected
