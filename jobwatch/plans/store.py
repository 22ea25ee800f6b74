"""The monitor's state on shared storage, and the scheduled nightly run.

Layout under one root folder:

* ``jobs/<id>`` - job dimensions; each sync writes a new one;
* ``log/<id>`` - the failure log; collection appends to it;
* ``versions/`` - append-only: which folder is which version of a table;
* ``outbox/`` - append-only alert mail requests; a failure named in one is
  notified, so sent flags are worked out when the log is read;
* ``rejects/`` - append-only rows that could not be logged;
* ``staging/`` - materialised rows on their way into an append.

Every write goes to a folder of its own and is recorded only once it is
whole.  A failed write leaves a folder that nothing refers to, so it
neither shows nor stands in the way of the next run.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators.alerts import mark_notified
from jobwatch.operators.report import failure_report
from jobwatch.plans.alerting import run_alerts
from jobwatch.plans.collection import run_collection
from jobwatch.sources.readers import JobSources
from jobwatch.sources.schemas import DIMENSION_COLUMNS, FAILURE_LOG, LOG_COLUMNS, MONITORED_JOBS, OUTBOX, REJECTS
from jobwatch.sources.sinks import read_or_empty

_SCHEMAS = {"jobs": MONITORED_JOBS, "log": FAILURE_LOG}
_COLUMNS = {"jobs": DIMENSION_COLUMNS, "log": LOG_COLUMNS}
_VERSIONS = "table string, version int, folder string"


class MonitorStore:
    """Versioned dimension and log, append-only outbox and rejects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self, table: str) -> tuple[int, str] | None:
        versions = read_or_empty(self.spark, f"{self.root}/versions", _VERSIONS)
        return versions.where(F.col("table") == table).agg(F.max(F.struct("version", "folder"))).first()[0]

    def current(self, table: str) -> int | None:
        """Latest version of ``jobs`` or ``log``, None before seeding."""
        latest = self._latest(table)
        return latest and latest[0]

    def path(self, table: str) -> str:
        """Where the current version lies."""
        return f"{self.root}/{table}/{self._latest(table)[1]}"

    def new_path(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def record(self, table: str, path: str) -> None:
        """Make the finished table at ``path`` the current version."""
        row = (table, (self.current(table) or 0) + 1, path.rsplit("/", 1)[1])
        self.spark.createDataFrame([row], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def stored(self, table: str) -> DataFrame:
        """The current version as it was written, with its declared columns."""
        return self.spark.read.schema(_SCHEMAS[table]).parquet(self.path(table)).select(*_COLUMNS[table])

    def read(self, table: str) -> DataFrame:
        """The current version; in the log, failures named in the outbox are marked as sent."""
        rows = self.stored(table)
        return mark_notified(rows, self.outbox) if table == "log" else rows

    @property
    def outbox(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/outbox", OUTBOX)

    @property
    def rejects(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/rejects/*", REJECTS)

    def seed(self, jobs: DataFrame, log: DataFrame) -> None:
        """Write the first versions of the dimension and the log, once.

        Both may be empty, as in a new installation.
        """
        for table, rows in (("jobs", jobs), ("log", log)):
            if self.current(table) is None:
                path = self.new_path(table)
                rows.select(*_COLUMNS[table]).write.mode("errorifexists").parquet(path)
                self.record(table, path)


def run_monitor(store: MonitorStore, sources: JobSources, as_of: datetime, minutes: int,
                server_name: str, default_to: str | None, profile: str) -> DataFrame:
    """Collect failures and send alerts; returns the new outbox rows.

    The sync writes the next dimension version; new failures are appended
    to the log, and digests to the outbox.  Run again on the same inputs, it
    appends no log or outbox rows: every candidate is logged and nothing is
    pending.
    """
    spark, staging = store.spark, f"{store.root}/staging"
    jobs_out = store.new_path("jobs")
    collected = run_collection(
        spark, sources, store.read("jobs"), store.path("log"), jobs_out, store.new_path("rejects"),
        staging, as_of, minutes, known_rejects=store.rejects)
    store.record("jobs", jobs_out)
    return run_alerts(spark, store.stored("log"), collected.jobs, f"{store.root}/outbox", staging,
                      server_name, default_to, profile)


def run_nightly(store: MonitorStore, sources: JobSources, as_of: datetime, minutes: int,
                server_name: str, default_to: str | None, profile: str) -> DataFrame:
    """One monitor run, then the numbered report of the whole log."""
    run_monitor(store, sources, as_of, minutes, server_name, default_to, profile)
    return failure_report(store.read("log"), store.read("jobs"))
