-- Backups moving two different files onto one path, ignoring case.
WITH f AS (SELECT DISTINCT backup_id, "FileID", "LogicalName", "Type" FROM backup_files),
r AS (
  SELECT f.backup_id, f."FileID",
         CASE WHEN upper(trim(f."Type")) = 'L' THEN v.log_path || f."LogicalName" || '.ldf'
              WHEN upper(trim(f."Type")) = 'D' AND f."FileID" = 1 THEN v.data_path || f."LogicalName" || '.mdf'
              ELSE v.data_path || f."LogicalName" || '.ndf' END AS target_path
  FROM f JOIN backup_sets s USING (backup_id) LEFT JOIN sql_servers v USING (server_id))
SELECT backup_id, lower(target_path) AS target_path, count(DISTINCT "FileID") AS files
FROM r WHERE target_path IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT "FileID") >= 2
