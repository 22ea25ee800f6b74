-- Violations in the backup manifests.
WITH top AS (
  SELECT backup_id, name FROM (
    SELECT backup_id, "DatabaseName" AS name,
           row_number() OVER (PARTITION BY backup_id ORDER BY "Position" DESC) AS rn
    FROM backup_headers) WHERE rn = 1)
SELECT DISTINCT * FROM (
  SELECT CAST(backup_id AS VARCHAR) AS key, 'no_header' AS rule, 'backup_id' AS "column" FROM backup_sets
    WHERE backup_id NOT IN (SELECT backup_id FROM backup_headers)
  UNION ALL SELECT CAST(backup_id AS VARCHAR), 'null_database', 'DatabaseName' FROM top WHERE name IS NULL
  UNION ALL SELECT CAST(backup_id AS VARCHAR), 'unknown_server', 'server_id' FROM backup_sets
    WHERE server_id NOT IN (SELECT server_id FROM sql_servers)
  UNION ALL SELECT CAST(backup_id AS VARCHAR), 'unknown_backup', 'backup_id' FROM
    (SELECT backup_id FROM backup_headers UNION ALL SELECT backup_id FROM backup_files)
    WHERE backup_id NOT IN (SELECT backup_id FROM backup_sets)
  UNION ALL SELECT CAST(backup_id AS VARCHAR) || ':' || CAST("FileID" AS VARCHAR), 'duplicate_file', 'FileID'
    FROM backup_files GROUP BY backup_id, "FileID" HAVING count(*) > 1
  UNION ALL SELECT CAST(backup_id AS VARCHAR) || ':' || CAST("FileID" AS VARCHAR), 'null_name', 'LogicalName'
    FROM backup_files WHERE "LogicalName" IS NULL
  UNION ALL SELECT CAST(backup_id AS VARCHAR) || ':' || CAST("FileID" AS VARCHAR), 'bad_type', 'Type'
    FROM backup_files WHERE "Type" IS NULL OR upper(trim("Type")) NOT IN ('D', 'L', 'S', 'F'))
