-- Header rows flagged damaged or with incomplete metadata.
SELECT h.backup_id, h."Position" AS position, h."DatabaseName" AS database_name, s.server_id,
       COALESCE(h."IsDamaged", false) AS is_damaged, COALESCE(h."HasIncompleteMetaData", false) AS incomplete
FROM backup_headers h LEFT JOIN backup_sets s USING (backup_id)
WHERE COALESCE(h."IsDamaged", false) OR COALESCE(h."HasIncompleteMetaData", false)
