-- Database name on each media file's highest-position header row.
SELECT backup_id, database_name FROM (
  SELECT h.backup_id, h."DatabaseName" AS database_name,
         row_number() OVER (PARTITION BY h.backup_id ORDER BY h."Position" DESC) AS rn
  FROM backup_headers h WHERE h.backup_id IN (SELECT backup_id FROM backup_sets))
WHERE rn = 1 AND database_name IS NOT NULL
