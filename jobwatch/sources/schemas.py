"""Declared schemas of every table jobwatch reads or writes.

Nothing is inferred: each scan names its schema, so a renamed or retyped
column fails loudly at the reader instead of deep inside a plan.  Times
are scheduler wall-clock values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DecimalType,
                               IntegerType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR, INT, LONG, SHORT = StringType(), IntegerType(), LongType(), ShortType()
BOOL, NTZ, BIN = BooleanType(), TimestampNTZType(), BinaryType()
DEC20, DEC25 = DecimalType(20, 0), DecimalType(25, 0)

# Scheduler catalog: one row per job that exists now.
JOB_CATALOG = _schema(
    ("job_id", STR), ("name", STR), ("enabled", BOOL), ("description", STR),
    ("category_id", INT), ("version_number", INT),
    ("date_created", NTZ), ("date_modified", NTZ))

# Scheduler category lookup.
JOB_CATEGORIES = _schema(("category_id", INT), ("name", STR))

# Run history: step executions (step_id > 0) and whole-run outcomes
# (step_id = 0) with packed yyyyMMdd dates, HHmmss times and H..Hmmss
# durations.
JOB_HISTORY = _schema(
    ("instance_id", LONG), ("job_id", STR), ("step_id", INT),
    ("step_name", STR), ("sql_message_id", INT), ("sql_severity", INT),
    ("message", STR), ("run_status", INT), ("run_date", INT),
    ("run_time", INT), ("run_duration", INT), ("retries_attempted", INT))

HISTORY_COLUMNS = [f.name for f in JOB_HISTORY.fields]

# The monitor's job dimension (overwrite-in-place with soft delete).
MONITORED_JOBS = _schema(
    ("job_id", LONG), ("job_id_guid", STR), ("job_name", STR),
    ("job_create_datetime", NTZ), ("job_last_modified_datetime", NTZ),
    ("job_category_name", STR), ("job_alert_send_sms", STR),
    ("job_alert_send_email", STR), ("job_alert_ticket_register", STR),
    ("is_enabled", BOOL), ("is_deleted", BOOL))

DIMENSION_COLUMNS = [f.name for f in MONITORED_JOBS.fields]

# Failure facts logged by the monitor; only the sent flag ever changes.
FAILURE_LOG = _schema(
    ("job_failure_id", LONG), ("job_id", LONG), ("instance_id", LONG),
    ("job_start_time", NTZ), ("job_failure_time", NTZ),
    ("job_failure_step_number", SHORT), ("job_failure_step_name", STR),
    ("job_failure_message", STR), ("job_step_failure_message", STR),
    ("job_step_severity", INT), ("job_step_message_id", INT),
    ("retries_attempted", INT), ("has_email_been_sent_to_operator", BOOL))

LOG_COLUMNS = [f.name for f in FAILURE_LOG.fields]

# Servers of the fleet with their default data and log directories.
SQL_SERVERS = _schema(("server_id", INT), ("server_name", STR),
                      ("data_path", STR), ("log_path", STR))

# One row per backup media file.
BACKUP_SETS = _schema(("backup_id", LONG), ("server_id", INT),
                      ("from_disk", STR))

# File list of each media file (the 22 file-list columns plus backup_id).
BACKUP_FILES = _schema(
    ("backup_id", LONG), ("LogicalName", STR), ("PhysicalName", STR),
    ("Type", STR), ("FileGroupName", STR), ("Size", DEC20), ("MaxSize", DEC20),
    ("FileID", LONG), ("CreateLSN", DEC25), ("DropLSN", DEC25),
    ("UniqueID", STR), ("ReadOnlyLSN", DEC25), ("ReadWriteLSN", DEC25),
    ("BackupSizeInBytes", LONG), ("SourceBlockSize", INT),
    ("FileGroupID", INT), ("LogGroupGUID", STR),
    ("DifferentialBaseLSN", DEC25), ("DifferentialBaseGUID", STR),
    ("IsReadOnly", BOOL), ("IsPresent", BOOL), ("TDEThumbprint", BIN),
    ("SnapshotUrl", STR))

# Header rows of each media file, one per backup set on it (the 56 header
# columns plus backup_id).
BACKUP_HEADERS = _schema(
    ("backup_id", LONG), ("BackupName", STR), ("BackupDescription", STR),
    ("BackupType", SHORT), ("ExpirationDate", NTZ), ("Compressed", BOOL),
    ("Position", SHORT), ("DeviceType", SHORT), ("UserName", STR),
    ("ServerName", STR), ("DatabaseName", STR), ("DatabaseVersion", INT),
    ("DatabaseCreationDate", NTZ), ("BackupSize", DEC20),
    ("FirstLSN", DEC25), ("LastLSN", DEC25), ("CheckpointLSN", DEC25),
    ("DatabaseBackupLSN", DEC25), ("BackupStartDate", NTZ),
    ("BackupFinishDate", NTZ), ("SortOrder", SHORT), ("CodePage", SHORT),
    ("UnicodeLocaleId", INT), ("UnicodeComparisonStyle", INT),
    ("CompatibilityLevel", SHORT), ("SoftwareVendorId", INT),
    ("SoftwareVersionMajor", INT), ("SoftwareVersionMinor", INT),
    ("SoftwareVersionBuild", INT), ("MachineName", STR), ("Flags", INT),
    ("BindingID", STR), ("RecoveryForkID", STR), ("Collation", STR),
    ("FamilyGUID", STR), ("HasBulkLoggedData", BOOL), ("IsSnapshot", BOOL),
    ("IsReadOnly", BOOL), ("IsSingleUser", BOOL),
    ("HasBackupChecksums", BOOL), ("IsDamaged", BOOL),
    ("BeginsLogChain", BOOL), ("HasIncompleteMetaData", BOOL),
    ("IsForceOffline", BOOL), ("IsCopyOnly", BOOL),
    ("FirstRecoveryForkID", STR), ("ForkPointLSN", DEC25),
    ("RecoveryModel", STR), ("DifferentialBaseLSN", DEC25),
    ("DifferentialBaseGUID", STR), ("BackupTypeDescription", STR),
    ("BackupSetGUID", STR), ("CompressedBackupSize", LONG),
    ("containment", SHORT), ("KeyAlgorithm", STR),
    ("EncryptorThumbprint", BIN), ("EncryptorType", STR))

# Alert mail requests produced by an alert run.
OUTBOX = StructType([
    StructField("job_id", LONG, True), StructField("profile_name", STR, True),
    StructField("recipients", STR, True), StructField("subject", STR, True),
    StructField("body_format", STR, True), StructField("body", STR, True),
    StructField("failure_count", LONG, True),
    StructField("instance_ids", ArrayType(LONG), True),
])

# Failed history rows that cannot be logged.
REJECTS = _schema(("instance_id", LONG), ("job_id_guid", STR), ("reason", STR))

TABLE_SCHEMAS = {
    "job_catalog": JOB_CATALOG,
    "job_categories": JOB_CATEGORIES,
    "job_history": JOB_HISTORY,
    "monitored_jobs": MONITORED_JOBS,
    "failure_log": FAILURE_LOG,
    "sql_servers": SQL_SERVERS,
    "backup_sets": BACKUP_SETS,
    "backup_files": BACKUP_FILES,
    "backup_headers": BACKUP_HEADERS,
}
