-- Compressed over raw bytes of compressed backup sets, per server.
SELECT s.server_id, count(*) AS sets, CAST(sum(h."BackupSize") AS DECIMAL(38, 0)) AS raw_bytes,
       CAST(sum(h."CompressedBackupSize") AS BIGINT) AS compressed_bytes,
       CAST(sum(h."CompressedBackupSize") AS DOUBLE) / CAST(sum(h."BackupSize") AS DOUBLE) AS ratio
FROM backup_headers h JOIN backup_sets s USING (backup_id)
WHERE COALESCE(h."Compressed", false) AND h."BackupSize" IS NOT NULL AND h."CompressedBackupSize" IS NOT NULL
GROUP BY 1
