"""Data-quality checks returning one row per (key, rule, column) violation.

Row-level rules of a table are evaluated in a single scan: each row
yields an array of the rules it breaks, which is exploded.  Key rules
(repeated keys) are one aggregate; reference rules are anti-joins
against the parent's keys.  Lengths count characters, not bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import int_div, valid_run_date
from jobwatch.functions.text import guid_key

VIOLATION_COLUMNS = ["key", "rule", "column"]


def _row_rules(df: DataFrame, key: Column, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Explode the (rule, column) pairs whose condition holds on each row."""
    broken = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                               F.lit(column).alias("column")))
                       for rule, column, cond in rules])
    return (df.select(key.alias("key"),
                      F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("v"))
            .select("key", "v.rule", "v.column"))


def _repeated(df: DataFrame, group: Column, key: Column, column: str) -> DataFrame:
    """``duplicate_key`` for every row whose ``group`` value is on another row."""
    counted = df.select(group.alias("__g"), key.alias("key"))
    repeated = counted.groupBy("__g").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return (counted.join(repeated.select("__g"), "__g")
            .select("key", F.lit("duplicate_key").alias("rule"), F.lit(column).alias("column")))


def _violation(df: DataFrame, key: Column, rule: str, column: str) -> DataFrame:
    return df.select(key.alias("key"), F.lit(rule).alias("rule"), F.lit(column).alias("column"))


def _too_long(column: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(column)) > limit, F.lit(False))


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` must appear in ``parent_column`` of ``parent``."""
    column: str
    parent: DataFrame
    parent_column: str


@dataclass(frozen=True)
class Contract:
    """Declared rules of a table.

    ``key`` is the expression that names a row in violations.  Rules:
    NOT NULL columns, maximum text lengths (in characters), a column whose
    value may be held by one row only (``unique``; every row sharing a
    value is reported, optionally after normalising it with
    ``unique_on``), and foreign keys.
    """
    key: Column
    not_null: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    unique: str | None = None
    unique_on: Column | None = None
    references: tuple[Reference, ...] = ()


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Distinct ``(key, rule, column)`` rows for every broken rule.

    Row rules (``not_null``, ``length``) run in one scan; ``duplicate_key``
    is one aggregate; ``foreign_key`` is an anti-join against the parent's
    keys (a NULL reference is not a violation).
    """
    key = contract.key
    parts = [_row_rules(df, key, [
        *[("not_null", c, F.col(c).isNull()) for c in contract.not_null],
        *[("length", c, _too_long(c, n)) for c, n in contract.max_lengths.items()]])]
    if contract.unique:
        value = contract.unique_on if contract.unique_on is not None else F.col(contract.unique)
        parts.append(_repeated(df.where(F.col(contract.unique).isNotNull()), value, key,
                               contract.unique))
    for ref in contract.references:
        parent = ref.parent.select(F.col(ref.parent_column).alias(ref.column)).distinct()
        orphans = df.where(F.col(ref.column).isNotNull()).join(parent, ref.column, "left_anti")
        parts.append(_violation(orphans, key, "foreign_key", ref.column))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.distinct()


def check_catalog_rules(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Missing values, over-long names, repeated GUIDs, unknown categories."""
    key = guid_key(F.col("job_id"))
    rows = _row_rules(catalog, key, [
        *[("not_null", c, F.col(c).isNull())
          for c in ["name", "enabled", "date_created", "date_modified"]],
        ("length", "name", _too_long("name", 128))])
    guids = catalog.select(key.alias("key"))
    repeated = (guids.groupBy("key").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
                .select("key", F.lit("duplicate_key").alias("rule"),
                        F.lit("job_id").alias("column")))
    orphans = _violation(
        catalog.where(F.col("category_id").isNotNull())
        .join(categories.select("category_id"), "category_id", "left_anti"),
        key, "foreign_key", "category_id")
    return rows.unionByName(repeated).unionByName(orphans).distinct()


def _known_guids(catalog: DataFrame, jobs: DataFrame) -> DataFrame:
    return (catalog.select(guid_key(F.col("job_id")).alias("__guid"))
            .unionByName(jobs.select(guid_key(F.col("job_id_guid")).alias("__guid")))
            .distinct())


def check_history_rules(history: DataFrame, catalog: DataFrame, jobs: DataFrame) -> DataFrame:
    """Repeated ids, impossible packed values, long step names, unknown jobs."""
    key = F.col("instance_id").cast("string")
    t, d = F.col("run_time"), F.col("run_duration")
    bad_time = (t < 0) | (int_div(t, 10000) > 23) | (int_div(t, 100) % 100 > 59) | (t % 100 > 59)
    bad_duration = (d < 0) | (int_div(d, 100) % 100 > 59) | (d % 100 > 59)
    rows = _row_rules(history, key, [
        ("bad_date", "run_date", ~valid_run_date(F.col("run_date"))),
        ("bad_time", "run_time", F.coalesce(bad_time, F.lit(False))),
        ("bad_duration", "run_duration", F.coalesce(bad_duration, F.lit(False))),
        ("length", "step_name", _too_long("step_name", 128))])
    repeated = (history.groupBy("instance_id").agg(F.count(F.lit(1)).alias("__n"))
                .where("__n > 1")
                .select(key.alias("key"), F.lit("duplicate_key").alias("rule"),
                        F.lit("instance_id").alias("column")))
    unknown = _violation(
        history.select("instance_id", guid_key(F.col("job_id")).alias("__guid"))
        .join(_known_guids(catalog, jobs), "__guid", "left_anti"),
        key, "unknown_job", "job_id")
    return rows.unionByName(repeated).unionByName(unknown).distinct()


def check_dimension_rules(jobs: DataFrame) -> DataFrame:
    """NOT NULL columns, declared text lengths and GUIDs held by several rows."""
    return check_contract(jobs, Contract(
        key=F.col("job_id").cast("string"),
        not_null=("job_id_guid", "job_name", "job_create_datetime",
                  "job_last_modified_datetime", "job_category_name", "is_enabled",
                  "is_deleted"),
        max_lengths={"job_name": 128, "job_category_name": 100, "job_alert_send_sms": 4000,
                     "job_alert_send_email": 4000, "job_alert_ticket_register": 4000},
        unique="job_id_guid", unique_on=guid_key(F.col("job_id_guid"))))


def check_log_rules(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Unknown jobs, over-long step names, instances logged twice, NULLs."""
    return check_contract(log, Contract(
        key=F.col("job_failure_id").cast("string"),
        not_null=tuple(log.columns),
        max_lengths={"job_failure_step_name": 250},
        unique="instance_id",
        references=(Reference("job_id", jobs, "job_id"),)))


# File types a backup file list may name: data, log, filestream, full-text.
FILE_TYPES = ["D", "L", "S", "F"]


def check_manifest_rules(sets: DataFrame, headers: DataFrame, files: DataFrame,
                         servers: DataFrame) -> DataFrame:
    """Media without headers or names, unknown servers and backups, bad files."""
    media_key = F.col("backup_id").cast("string")
    no_header = _violation(sets.join(headers.select("backup_id"), "backup_id", "left_anti"),
                           media_key, "no_header", "backup_id")
    top = headers.groupBy("backup_id").agg(
        F.max_by("DatabaseName", "Position").alias("__name"))
    null_database = _violation(top.where(F.col("__name").isNull()), media_key,
                               "null_database", "DatabaseName")
    unknown_server = _violation(
        sets.join(servers.select("server_id"), "server_id", "left_anti"),
        media_key, "unknown_server", "server_id")
    referenced = headers.select("backup_id").unionByName(files.select("backup_id"))
    unknown_backup = _violation(referenced.join(sets.select("backup_id"), "backup_id",
                                                "left_anti"),
                                media_key, "unknown_backup", "backup_id")
    file_key = F.concat(F.col("backup_id").cast("string"), F.lit(":"),
                        F.col("FileID").cast("string"))
    kind = F.upper(F.trim(F.col("Type")))
    file_rows = _row_rules(files, file_key, [
        ("null_name", "LogicalName", F.col("LogicalName").isNull()),
        ("bad_type", "Type", ~F.coalesce(kind.isin(*FILE_TYPES), F.lit(False)))])
    repeated = (files.groupBy("backup_id", "FileID").agg(F.count(F.lit(1)).alias("__n"))
                .where("__n > 1")
                .select(file_key.alias("key"), F.lit("duplicate_file").alias("rule"),
                        F.lit("FileID").alias("column")))
    return (no_header.unionByName(null_database).unionByName(unknown_server)
            .unionByName(unknown_backup).unionByName(file_rows).unionByName(repeated)
            .distinct())
