"""Alert digests: one HTML mail per job with pending failures.

A log row is *pending* while its sent flag is false.  The digest of a job
lists its pending rows oldest first; the banner shows the number of
pending rows across all jobs, the same in every mail.  Digests are built
by one grouped aggregate (an ordered ``listagg`` with partial
aggregation before the shuffle on ``job_id``), not by a loop over jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal
from jobwatch.functions.text import html_escape, mail_datetime_text

# Column headings of the digest table, in display order.
DIGEST_HEADINGS = ["Job Name", "Server Job Start Time", "Server Job Failure Time",
                   "Failure Step Name", "Job Failure Message",
                   "Job Step Failure Message"]

_HEAD_CELL = '<th bgcolor="#F29C89">{}</th>'
_BANNER = ('<html><body><table border=1><tr><th colspan="6" bgcolor="#F29C89" '
           'align="left">Total Failed Jobs: ')


def pending_rows(log: DataFrame) -> DataFrame:
    """Log rows not yet notified."""
    return log.where(~F.col("has_email_been_sent_to_operator"))


def pending_count(log: DataFrame) -> DataFrame:
    """One row: the number of pending rows over all jobs."""
    return pending_rows(log).agg(F.count(F.lit(1)).alias("pending"))


def pending_total(log: DataFrame) -> int:
    """The pending count as a number (one small aggregate)."""
    return int(pending_count(log).first()[0])


def pending_jobs(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension rows with pending failures, whatever their flags."""
    return jobs.join(pending_rows(log).select("job_id"), "job_id", "left_semi").select(
        "job_id", "job_name", "job_alert_send_email")


def _cell(col) -> F.Column:
    return F.concat(F.lit('<td valign="top">'), html_escape(col), F.lit("</td>"))


def render_digests(log: DataFrame, jobs: DataFrame, server_name: str,
                   total_pending: int | None = None) -> DataFrame:
    """Subject, HTML body, count and covered instance ids per pending job.

    Rows are ordered by failure time, then instance id.  Cell text and the
    server name are HTML-escaped; names are never cut.
    """
    total = pending_total(log) if total_pending is None else total_pending
    names = jobs.select("job_id", "job_name")
    rows = pending_rows(log).join(names, "job_id").select(
        "job_id", "instance_id", "job_failure_time",
        F.concat(F.lit("<tr>"), _cell(F.col("job_name")),
                 _cell(mail_datetime_text(F.col("job_start_time"))),
                 _cell(mail_datetime_text(F.col("job_failure_time"))),
                 _cell(F.col("job_failure_step_name")),
                 _cell(F.col("job_failure_message")),
                 _cell(F.col("job_step_failure_message")),
                 F.lit("</tr>")).alias("row_html"))
    digests = rows.groupBy("job_id").agg(
        F.expr("listagg(row_html, '') WITHIN GROUP "
               "(ORDER BY job_failure_time, instance_id)").alias("rows_html"),
        F.count(F.lit(1)).alias("failure_count"),
        F.array_sort(F.collect_list("instance_id")).alias("instance_ids"))
    server = html_escape(F.lit(server_name))
    head = "".join(_HEAD_CELL.format(h) for h in DIGEST_HEADINGS)
    body = F.concat(F.lit("At least one failure has occurred on "), server,
                    F.lit(":" + _BANNER + str(total) + "</th></tr><tr>" + head + "</tr>"),
                    F.col("rows_html"), F.lit("</table></body></html>"))
    return digests.select(
        "job_id", F.concat(F.lit("Failed Job Alert: "), server).alias("subject"),
        body.alias("body"), "failure_count", "instance_ids")


def route_alerts(digests: DataFrame, jobs: DataFrame, default_to: str | None,
                 profile: str) -> DataFrame:
    """Outbox rows: the job's address when not NULL, else ``default_to``.

    An empty address is kept as it is; with no default the recipient can
    be NULL and the row stays so that the gap is visible.
    """
    address = jobs.select("job_id", "job_alert_send_email")
    return digests.join(address, "job_id", "left").select(
        "job_id", F.lit(profile).alias("profile_name"),
        F.coalesce(F.col("job_alert_send_email"),
                   F.lit(default_to).cast("string")).alias("recipients"),
        "subject", F.lit("html").alias("body_format"), "body", "failure_count",
        "instance_ids")


def sent_ids(digests: DataFrame) -> DataFrame:
    """Instance ids that the digests cover, each once."""
    return digests.select(F.explode("instance_ids").alias("instance_id")).distinct()


def mark_notified(log: DataFrame, digests: DataFrame) -> DataFrame:
    """The log with the sent flag set on exactly the covered instance ids."""
    covered = sent_ids(digests).withColumn("__covered", F.lit(True))
    marked = log.join(covered, "instance_id", "left")
    return marked.select(*[
        (F.col("has_email_been_sent_to_operator") | F.col("__covered").isNotNull())
        .alias(c) if c == "has_email_been_sent_to_operator" else F.col(c)
        for c in log.columns])


def missing_alert_recipients(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pending jobs whose address is NULL (missing) or blank (empty)."""
    counts = pending_rows(log).groupBy("job_id").agg(F.count(F.lit(1)).alias("failure_count"))
    email = F.col("job_alert_send_email")
    state = (F.when(email.isNull(), "missing")
             .when(F.trim(F.regexp_replace(email, r"\s", "")) == "", "empty"))
    return (jobs.join(counts, "job_id")
            .select("job_id", "job_name", state.alias("address_state"), "failure_count")
            .where(F.col("address_state").isNotNull()))


def alert_volume_by_recipient(outbox: DataFrame) -> DataFrame:
    """Digests and failures per recipient value, exactly as routed."""
    return outbox.groupBy("recipients").agg(
        F.count(F.lit(1)).alias("digests"), F.sum("failure_count").alias("failures"))


def pending_alert_age(log: DataFrame, jobs: DataFrame, as_of) -> DataFrame:
    """Per dimension job with pending failures: count, oldest, hours waiting.

    ``hours_pending`` is the whole hours from the oldest pending failure
    time to ``as_of``; jobs whose digests keep failing to go out surface
    at the top when sorted by it.
    """
    pending = pending_rows(log).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("job_failure_time").alias("oldest_failure"))
    return (jobs.select("job_id", "job_name", "job_alert_send_email").join(pending, "job_id")
            .withColumn("hours_pending", F.timestamp_diff(
                "HOUR", F.col("oldest_failure"), ntz_literal(as_of))))
