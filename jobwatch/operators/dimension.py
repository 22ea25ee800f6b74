"""The monitor's job dimension: snapshot, upsert, soft delete, sync.

The dimension is overwritten in place with a soft delete: a catalog job
seen for the first time is inserted with a new surrogate id, a known job
takes the catalog's values only when the catalog row is strictly newer,
and a job missing from the catalog is disabled and flagged deleted.
GUIDs match trimmed and case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.text import guid_key
from jobwatch.operators.keys import assign_ids
from jobwatch.sources.schemas import DIMENSION_COLUMNS

# Columns a strictly newer catalog row overwrites.
_SYNCED = ["job_name", "job_create_datetime", "job_last_modified_datetime",
           "job_category_name", "is_enabled", "is_deleted"]


def job_snapshot(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog rows in dimension shape, category name resolved.

    The category is ``''`` when the id is NULL, unknown or names NULL.
    """
    names = categories.select("category_id", F.col("name").alias("category_name"))
    return catalog.join(names, "category_id", "left").select(
        guid_key(F.col("job_id")).alias("job_id_guid"),
        F.col("name").alias("job_name"),
        F.col("date_created").alias("job_create_datetime"),
        F.col("date_modified").alias("job_last_modified_datetime"),
        F.col("enabled").alias("is_enabled"),
        F.lit(False).alias("is_deleted"),
        F.coalesce(F.col("category_name"), F.lit("")).alias("job_category_name"))


def _new_jobs(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    known = jobs.select(guid_key(F.col("job_id_guid")).alias("job_id_guid"))
    return snapshot.join(known, "job_id_guid", "left_anti")


def assign_job_ids(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    """New catalog jobs with ids after the dimension's maximum, by GUID."""
    new = _new_jobs(snapshot, jobs)
    return assign_ids(new, jobs, "job_id", [F.col("job_id_guid")])


def _inserts(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    numbered = assign_job_ids(snapshot, jobs)
    return numbered.select(
        "job_id", "job_id_guid", "job_name", "job_create_datetime",
        "job_last_modified_datetime", "job_category_name",
        F.lit(None).cast("string").alias("job_alert_send_sms"),
        F.lit(None).cast("string").alias("job_alert_send_email"),
        F.lit(None).cast("string").alias("job_alert_ticket_register"),
        "is_enabled", "is_deleted")


def _matched(jobs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Dimension rows left-joined to their snapshot row (``src_*``)."""
    src = snapshot.select(*[F.col(c).alias(f"src_{c}") for c in snapshot.columns])
    return jobs.join(src, guid_key(F.col("job_id_guid")) == F.col("src_job_id_guid"),
                     "left")


def _apply_newer(matched: DataFrame) -> list:
    newer = F.col("src_job_last_modified_datetime") > F.col("job_last_modified_datetime")
    return [F.when(newer, F.col(f"src_{c}")).otherwise(F.col(c)).alias(c)
            if c in _SYNCED else F.col(c) for c in DIMENSION_COLUMNS]


def upsert_jobs(jobs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the dimension without soft deletes."""
    matched = _matched(jobs, snapshot)
    kept = matched.select(*_apply_newer(matched)).withColumn(
        "job_id_guid", guid_key(F.col("job_id_guid")))
    return kept.unionByName(_inserts(snapshot, jobs))


def soft_delete_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Disable and flag deleted every dimension row absent from the catalog."""
    present = (catalog.select(guid_key(F.col("job_id")).alias("__present_guid"))
               .distinct().withColumn("__present", F.lit(True)))
    marked = jobs.join(present, guid_key(F.col("job_id_guid")) == F.col("__present_guid"),
                       "left")
    gone = F.col("__present").isNull()
    return marked.select(*[
        (F.when(gone, F.lit(False)).otherwise(F.col("is_enabled"))).alias(c)
        if c == "is_enabled" else
        (F.when(gone, F.lit(True)).otherwise(F.col("is_deleted"))).alias(c)
        if c == "is_deleted" else F.col(c) for c in DIMENSION_COLUMNS])


def sync_job_dimension(jobs: DataFrame, catalog: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Upsert the catalog into the dimension, then soft-delete vanished jobs.

    One pass: each dimension row is joined to its snapshot row once; rows
    without one are soft-deleted, rows with a strictly newer one take its
    values, and unseen catalog jobs are appended with new ids.
    """
    snapshot = job_snapshot(catalog, categories)
    matched = _matched(jobs, snapshot)
    gone = F.col("src_job_id_guid").isNull()
    updated = matched.select(*_apply_newer(matched), gone.alias("__gone"))
    kept = updated.select(*[
        F.when(F.col("__gone"), F.lit(False)).otherwise(F.col(c)).alias(c)
        if c == "is_enabled" else
        F.when(F.col("__gone"), F.lit(True)).otherwise(F.col(c)).alias(c)
        if c == "is_deleted" else
        guid_key(F.col(c)).alias(c) if c == "job_id_guid" else F.col(c)
        for c in DIMENSION_COLUMNS])
    return kept.unionByName(_inserts(snapshot, jobs))


def dimension_changes(jobs: DataFrame, catalog: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """What a sync does to each job: inserted, updated, unchanged, soft_deleted."""
    snapshot = job_snapshot(catalog, categories)
    matched = _matched(jobs, snapshot)
    change = (F.when(F.col("src_job_id_guid").isNull(), "soft_deleted")
              .when(F.col("src_job_last_modified_datetime")
                    > F.col("job_last_modified_datetime"), "updated")
              .otherwise("unchanged"))
    existing = matched.select("job_id", guid_key(F.col("job_id_guid")).alias("job_id_guid"),
                              change.alias("change"))
    inserted = assign_job_ids(snapshot, jobs).select(
        "job_id", "job_id_guid", F.lit("inserted").alias("change"))
    return existing.unionByName(inserted)


def job_keys(jobs: DataFrame) -> DataFrame:
    """GUID -> lowest surrogate id, for attaching ids to history rows."""
    return (jobs.groupBy(guid_key(F.col("job_id_guid")).alias("job_id_guid"))
            .agg(F.min("job_id").alias("job_id")))
