-- Log backups starting past every earlier log's last LSN.
SELECT server_id, database_name, backup_id, position, first_lsn, expected_lsn FROM (
  SELECT s.server_id, h."DatabaseName" AS database_name, h.backup_id, h."Position" AS position,
         h."FirstLSN" AS first_lsn,
         max(h."LastLSN") OVER (PARTITION BY s.server_id, h."DatabaseName"
             ORDER BY h."FirstLSN", h."LastLSN", h.backup_id, h."Position"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected_lsn
  FROM backup_headers h JOIN backup_sets s USING (backup_id)
  WHERE h."DatabaseName" IS NOT NULL AND h."BackupType" = 2
    AND h."FirstLSN" IS NOT NULL AND h."LastLSN" IS NOT NULL)
WHERE first_lsn > expected_lsn
