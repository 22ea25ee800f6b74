-- Backup sets, bytes and start span per database.
SELECT s.server_id, h."DatabaseName" AS database_name,
       count(*) FILTER (WHERE h."BackupType" = 1) AS full_sets,
       count(*) FILTER (WHERE h."BackupType" = 5) AS diff_sets,
       count(*) FILTER (WHERE h."BackupType" = 2) AS log_sets,
       CAST(sum(h."BackupSize") AS DECIMAL(38, 0)) AS total_bytes,
       min(h."BackupStartDate") AS first_start, max(h."BackupStartDate") AS last_start
FROM backup_headers h JOIN backup_sets s USING (backup_id)
WHERE h."DatabaseName" IS NOT NULL GROUP BY 1, 2
