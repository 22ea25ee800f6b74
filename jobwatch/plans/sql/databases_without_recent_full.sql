-- Databases whose latest full backup finished before 2026-02-22, or that have none.
SELECT * FROM (
  SELECT s.server_id, h."DatabaseName" AS database_name,
         max(CASE WHEN h."BackupType" = 1 THEN h."BackupFinishDate" END) AS last_full,
         count(*) AS backup_sets
  FROM backup_headers h JOIN backup_sets s USING (backup_id)
  WHERE h."DatabaseName" IS NOT NULL GROUP BY 1, 2)
WHERE last_full IS NULL OR last_full < TIMESTAMP '2026-02-22 00:00:00'
