"""The alert run: render digests of pending failures and append them to the outbox.

The outbox is also the record of what was sent: a failure whose instance id
stands in it is notified.  So the log is never written again, and its message
texts are read for pending failures only.  A run that breaks off before the
append has sent nothing; one that breaks off after it has sent everything.
Either way a rerun queues no digest twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators.alerts import pending_rows, render_digests, route_alerts, sent_ids
from jobwatch.session import checkpointed
from jobwatch.sources.schemas import OUTBOX
from jobwatch.sources.sinks import append_rows, read_or_empty

OUTBOX_COLUMNS = [f.name for f in OUTBOX.fields]
# Up to this many pending ids (a few MB) are sent to every task that reads the log.
BROADCAST_IDS = 500_000


def unsent_rows(log: DataFrame, outbox: DataFrame) -> tuple[DataFrame, int]:
    """Pending log rows that no digest of ``outbox`` covers, and their number."""
    ids = checkpointed(pending_rows(log).select("instance_id").join(sent_ids(outbox), "instance_id", "left_anti"))
    total = ids.count()
    ids = ids.distinct()
    return pending_rows(log).join(F.broadcast(ids) if total <= BROADCAST_IDS else ids, "instance_id", "left_semi"), total


def run_alerts(spark: SparkSession, log: DataFrame, jobs: DataFrame, outbox_path: str, staging: str,
               server_name: str, default_to: str | None, profile: str) -> DataFrame:
    """Append this run's digests to the outbox and return them.

    The result is empty when nothing is pending.
    """
    pending, total = unsent_rows(log, read_or_empty(spark, outbox_path, OUTBOX))
    digests = render_digests(pending, jobs, server_name, total)
    return append_rows(spark, route_alerts(digests, jobs, default_to, profile).select(*OUTBOX_COLUMNS), outbox_path, staging)
