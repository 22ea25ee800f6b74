-- Target path of every distinct database file of a known backup.
WITH f AS (SELECT DISTINCT backup_id, "FileID", "LogicalName", "Type" FROM backup_files)
SELECT f.backup_id, f."FileID", f."LogicalName",
       CASE WHEN upper(trim(f."Type")) = 'L' THEN v.log_path || f."LogicalName" || '.ldf'
            WHEN upper(trim(f."Type")) = 'D' AND f."FileID" = 1 THEN v.data_path || f."LogicalName" || '.mdf'
            ELSE v.data_path || f."LogicalName" || '.ndf' END AS target_path
FROM f JOIN backup_sets s USING (backup_id) LEFT JOIN sql_servers v USING (server_id)
