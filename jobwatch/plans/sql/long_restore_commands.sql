-- Restore commands longer than 4,000 characters.
WITH commands AS (
SELECT * FROM (WITH top AS (
  SELECT backup_id, database_name FROM (
    SELECT h.backup_id, h."DatabaseName" AS database_name,
           row_number() OVER (PARTITION BY h.backup_id ORDER BY h."Position" DESC) AS rn
    FROM backup_headers h) WHERE rn = 1 AND database_name IS NOT NULL),
f AS (SELECT DISTINCT backup_id, "FileID", "LogicalName", "Type" FROM backup_files),
clauses AS (
  SELECT f.backup_id, f."FileID",
         ', MOVE N''' || replace(f."LogicalName", '''', '''''') || ''' TO N'''
           || replace(CASE WHEN upper(trim(f."Type")) = 'L' THEN v.log_path || f."LogicalName" || '.ldf'
                           WHEN upper(trim(f."Type")) = 'D' AND f."FileID" = 1 THEN v.data_path || f."LogicalName" || '.mdf'
                           ELSE v.data_path || f."LogicalName" || '.ndf' END, '''', '''''')
           || '''' AS clause
  FROM f JOIN backup_sets s USING (backup_id) LEFT JOIN sql_servers v USING (server_id)),
moves AS (
  SELECT backup_id, string_agg(clause, '' ORDER BY "FileID") AS moves,
         count(*) FILTER (WHERE clause IS NULL) AS broken
  FROM clauses GROUP BY backup_id)
SELECT s.backup_id, t.database_name,
       CASE WHEN COALESCE(m.broken, 0) > 0 THEN NULL
            ELSE 'RESTORE DATABASE [' || replace(t.database_name, ']', ']]') || '] FROM DISK = N'''
                 || replace(s.from_disk, '''', '''''') || ''' WITH REPLACE,STATS=2,RECOVERY'
                 || COALESCE(m.moves, '') END AS command
FROM backup_sets s JOIN top t USING (backup_id) LEFT JOIN moves m USING (backup_id)
))
SELECT backup_id, CAST(length(command) AS INTEGER) AS command_length FROM commands
WHERE command IS NOT NULL AND length(command) > 4000
