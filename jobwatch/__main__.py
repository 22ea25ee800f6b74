"""Command line: list the jobs, run one over an export folder, or run the monitor.

    python -m jobwatch list
    python -m jobwatch run collect_failures /exports/2026-02-28 /out/new_failures
    python -m jobwatch monitor /exports/2026-02-28 /shared/monitor

``run`` writes the job's result as Parquet to the output folder (which
must not exist).  A streaming job given ``--state`` goes on where its last
run with that folder stopped.

``monitor`` is the scheduled run.  It keeps the job dimension, the failure log
and the outbox in a store, which the first run creates, so every failure is
logged and alerted once however often it runs.  Spark settings come from ``spark-submit`` or the
environment as usual; a session without ``spark.checkpoint.dir`` keeps its
state in ``<out>.state`` beside the result.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from jobwatch.plans import alerts, analytics, backups, monitor, quality, storage, streams
from jobwatch.plans.settings import DEFAULT_ALERT_ADDRESS, DEFAULT_LOOKBACK_MINUTES, DEFAULT_MAIL_PROFILE, DEFAULT_SERVER_NAME
from jobwatch.plans.store import MonitorStore, run_monitor
from jobwatch.session import build_session, use_state_folder
from jobwatch.sources.readers import read_job_sources, read_monitor_state
from jobwatch.sources.schemas import FAILURE_LOG, MONITORED_JOBS

MODULES = (monitor, alerts, backups, analytics, quality, storage, streams)


def jobs() -> dict[str, object]:
    """Every public ``(spark, folder, ...)`` job of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"]):
                found[name.removesuffix("_table")] = fn
    return dict(sorted(found.items()))


def _monitor(args: argparse.Namespace) -> int:
    spark = build_session()
    use_state_folder(f"{args.store.rstrip('/')}/checkpoints")
    store = MonitorStore(spark, args.store)
    if args.seed:
        store.seed(*read_monitor_state(spark, args.seed))
    else:
        store.seed(spark.createDataFrame([], MONITORED_JOBS), spark.createDataFrame([], FAILURE_LOG))
    queued = run_monitor(store, read_job_sources(spark, args.folder), args.as_of or datetime.now(), args.minutes,
                         args.server_name, args.default_to, args.profile)
    print(f"{queued.count()} alerts queued in {args.store}/outbox")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="export folder with one Parquet table per name")
    run.add_argument("out", help="output folder for the result (Parquet)")
    run.add_argument("--state", help="folder in which a streaming job keeps its progress")
    monitor_run = sub.add_parser("monitor", help="collect new failures and queue alerts, on stored state")
    monitor_run.add_argument("folder", help="export folder with the job catalog, categories and history")
    monitor_run.add_argument("store", help="folder of the monitor's own tables")
    monitor_run.add_argument("--seed", help="export folder whose dimension and log a new store starts from")
    monitor_run.add_argument("--as-of", type=datetime.fromisoformat, help="time of the poll (default: now)")
    monitor_run.add_argument("--minutes", type=int, default=DEFAULT_LOOKBACK_MINUTES, help="lookback of the poll")
    monitor_run.add_argument("--server-name", default=DEFAULT_SERVER_NAME)
    monitor_run.add_argument("--default-to", default=DEFAULT_ALERT_ADDRESS, help="recipient for jobs without an address")
    monitor_run.add_argument("--profile", default=DEFAULT_MAIL_PROFILE)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.command == "monitor":
        return _monitor(args)
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m jobwatch list'")
    options = {"state": args.state} if args.state else {}
    if options and "state" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no state between runs")
    spark = build_session()
    use_state_folder(f"{args.out.rstrip('/')}.state")
    registry[args.job](spark, args.folder, **options).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
