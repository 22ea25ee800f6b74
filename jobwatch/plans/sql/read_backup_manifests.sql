-- Every stored file-list row as it is.
SELECT * FROM backup_files
