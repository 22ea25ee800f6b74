-- Catalog rows in dimension shape with category names resolved.
SELECT lower(trim(c.job_id)) AS job_id_guid, c.name AS job_name,
       c.date_created AS job_create_datetime, c.date_modified AS job_last_modified_datetime,
       c.enabled AS is_enabled, false AS is_deleted, COALESCE(k.name, '') AS job_category_name
FROM job_catalog c LEFT JOIN job_categories k ON k.category_id = c.category_id
