-- Backup throughput per server in MiB per second.
WITH t AS (
  SELECT s.server_id, count(*) AS sets, CAST(sum(h."BackupSize") AS DECIMAL(38, 0)) AS total_bytes,
         CAST(sum(date_diff('second', h."BackupStartDate", h."BackupFinishDate")) AS BIGINT) AS total_seconds
  FROM backup_headers h JOIN backup_sets s USING (backup_id)
  WHERE h."BackupSize" IS NOT NULL AND h."BackupStartDate" IS NOT NULL AND h."BackupFinishDate" IS NOT NULL
  GROUP BY 1)
SELECT server_id, sets, total_bytes, total_seconds,
       CASE WHEN total_seconds <> 0 THEN CAST(total_bytes AS DOUBLE) / 1048576 / total_seconds END AS mb_per_second
FROM t
