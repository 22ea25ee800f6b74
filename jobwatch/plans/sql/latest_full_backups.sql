-- Most recent full backup set of every database.
SELECT server_id, database_name, backup_id, position, finished, from_disk FROM (
  SELECT s.server_id, h."DatabaseName" AS database_name, h.backup_id, h."Position" AS position,
         h."BackupFinishDate" AS finished, s.from_disk,
         row_number() OVER (PARTITION BY s.server_id, h."DatabaseName"
                            ORDER BY h."BackupFinishDate" DESC NULLS LAST, h.backup_id DESC, h."Position" DESC) AS rn
  FROM backup_headers h JOIN backup_sets s USING (backup_id)
  WHERE h."DatabaseName" IS NOT NULL AND h."BackupType" = 1)
WHERE rn = 1
