"""Restore planning over backup manifests of a whole fleet.

For each backup media file: the database it restores (the name on its
highest-position header row), the target path of every database file
(the server's default data or log directory plus the logical name and
an extension), and the restore command that moves each file there.
Commands are text and never run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.text import bracketed_name, quoted_literal

# Extensions by file role: log file, primary data file, other data files.
LOG_EXTENSION, PRIMARY_EXTENSION, SECONDARY_EXTENSION = ".ldf", ".mdf", ".ndf"
# The original tool's secondary extension carries a trailing space.
VERBATIM_SECONDARY_EXTENSION = ".ndf "
# Options of every restore command.
RESTORE_OPTIONS = " WITH REPLACE,STATS=2,RECOVERY"


def backup_database(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Database name on each media file's highest-position header row.

    Media without headers, or whose top header names no database, give
    no row, even when a lower position has a name.
    """
    top = headers.groupBy("backup_id").agg(
        F.max_by("DatabaseName", "Position").alias("database_name"))
    return (top.join(sets.select("backup_id"), "backup_id", "left_semi")
            .where(F.col("database_name").isNotNull()))


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per (backup_id, FileID); repeated manifest rows are copies."""
    return files.dropDuplicates(["backup_id", "FileID"])


def _file_roles(files: DataFrame, sets: DataFrame, servers: DataFrame) -> DataFrame:
    dirs = servers.select("server_id", "data_path", "log_path")
    kind = F.upper(F.trim(F.col("Type")))
    return (distinct_files(files).select("backup_id", "FileID", "LogicalName", "Type")
            .join(sets.select("backup_id", "server_id"), "backup_id")
            .join(dirs, "server_id", "left")
            .withColumn("__is_log", F.coalesce(kind == "L", F.lit(False)))
            .withColumn("__is_primary", F.coalesce((kind == "D") & (F.col("FileID") == 1),
                                                   F.lit(False))))


def _target(secondary_extension: str) -> Column:
    directory = F.when(F.col("__is_log"), F.col("log_path")).otherwise(F.col("data_path"))
    extension = (F.when(F.col("__is_log"), F.lit(LOG_EXTENSION))
                 .when(F.col("__is_primary"), F.lit(PRIMARY_EXTENSION))
                 .otherwise(F.lit(secondary_extension)))
    return F.concat(directory, F.col("LogicalName"), extension)


def relocate_files(files: DataFrame, sets: DataFrame, servers: DataFrame) -> DataFrame:
    """Target path of every distinct database file of a known backup.

    NULL when the logical name or the needed directory is NULL; no
    separator is added after the directory.
    """
    return _file_roles(files, sets, servers).select(
        "backup_id", "FileID", "LogicalName",
        _target(SECONDARY_EXTENSION).alias("target_path"))


def move_clauses(files: DataFrame, sets: DataFrame, servers: DataFrame, quote, secondary_extension: str) -> DataFrame:
    """``backup_id, moves, broken``: MOVE clauses by FileID, and how many files have no target."""
    clauses = _file_roles(files, sets, servers).select(
        "backup_id", "FileID",
        F.concat(F.lit(", MOVE N'"), quote(F.col("LogicalName")), F.lit("' TO N'"),
                 quote(_target(secondary_extension)), F.lit("'")).alias("clause"))
    return clauses.groupBy("backup_id").agg(
        F.expr("listagg(clause, '') WITHIN GROUP (ORDER BY FileID)").alias("moves"),
        F.count_if(F.col("clause").isNull()).alias("broken"))


def restore_commands(sets: DataFrame, headers: DataFrame, files: DataFrame,
                     servers: DataFrame, verbatim: bool = False) -> DataFrame:
    """One restore command per media file whose top header names a database.

    The default text brackets the database name (``]`` doubled) and
    doubles quotes inside every ``N'...'`` literal.  ``verbatim=True``
    gives the original tool's text: nothing escaped and ``.ndf `` with a
    trailing space.  A file with a NULL logical name or directory makes
    the command NULL; a media file with no files gets the prefix alone.
    Commands are never cut.
    """
    quote = (lambda c: c) if verbatim else quoted_literal
    name = (lambda c: c) if verbatim else bracketed_name
    moves = move_clauses(files, sets, servers, quote, VERBATIM_SECONDARY_EXTENSION if verbatim else SECONDARY_EXTENSION)
    databases = backup_database(headers, sets).join(
        sets.select("backup_id", "from_disk"), "backup_id")
    prefix = F.concat(F.lit("RESTORE DATABASE "), name(F.col("database_name")),
                      F.lit(" FROM DISK = N'"), quote(F.col("from_disk")),
                      F.lit("'" + RESTORE_OPTIONS))
    command = (F.when(F.col("broken") > 0, F.lit(None).cast("string"))
               .otherwise(F.concat(prefix, F.coalesce(F.col("moves"), F.lit("")))))
    return databases.join(moves, "backup_id", "left").select(
        "backup_id", "database_name", command.alias("command"))


def restore_scripts(steps: DataFrame, files: DataFrame, sets: DataFrame, servers: DataFrame) -> DataFrame:
    """One command for each step of the databases' restore sequences.

    The first step replaces the database and moves its files; only the last
    one opens it for use.  As in single commands, a file without a name or
    directory makes the first command NULL.
    """
    database = ["server_id", "database_name"]
    lengths = steps.groupBy(*database).agg(F.max("step").alias("steps"))
    first = F.col("step") == 1
    heads = steps.where(first).select("backup_id").distinct()
    moves = move_clauses(files.join(heads, "backup_id", "left_semi"), sets, servers, quoted_literal, SECONDARY_EXTENSION)
    command = F.concat(
        F.when(F.col("backup_type") == "log", "RESTORE LOG ").otherwise("RESTORE DATABASE "), bracketed_name(F.col("database_name")),
        F.lit(" FROM DISK = N'"), quoted_literal(F.col("from_disk")), F.lit("' WITH FILE="), F.col("position").cast("string"),
        F.when(first, ",REPLACE,STATS=2,").otherwise(",STATS=2,"), F.when(F.col("step") == F.col("steps"), "RECOVERY").otherwise("NORECOVERY"),
        F.when(first, F.coalesce("moves", F.lit(""))).otherwise(""))
    return (steps.join(lengths, database).join(moves, "backup_id", "left")
            .select(*database, "step", "backup_id", F.when(~first | F.coalesce(F.col("broken") == 0, F.lit(True)), command).alias("command")))


def long_restore_commands(commands: DataFrame, limit: int = 4000) -> DataFrame:
    """Commands longer than ``limit`` characters (code points)."""
    length = F.length(F.col("command"))
    return (commands.where(F.col("command").isNotNull() & (length > limit))
            .select("backup_id", length.cast("int").alias("command_length")))


def restore_target_conflicts(relocated: DataFrame) -> DataFrame:
    """Backups moving two different files onto one path (case-insensitive)."""
    return (relocated.where(F.col("target_path").isNotNull())
            .groupBy("backup_id", F.lower(F.col("target_path")).alias("target_path"))
            .agg(F.countDistinct("FileID").alias("files"))
            .where(F.col("files") >= 2))
