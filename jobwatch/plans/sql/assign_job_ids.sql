-- Surrogate ids of catalog jobs new to the dimension.
WITH snap AS (
  SELECT lower(trim(c.job_id)) AS g, c.name, c.date_created, c.date_modified, c.enabled,
         COALESCE(k.name, '') AS cat
  FROM job_catalog c LEFT JOIN job_categories k ON k.category_id = c.category_id),
matched AS (
  SELECT m.*, s.g AS sg, s.name AS s_name, s.date_created AS s_created,
         s.date_modified AS s_modified, s.enabled AS s_enabled, s.cat AS s_cat,
         s.date_modified > m.job_last_modified_datetime AS newer
  FROM monitored_jobs m LEFT JOIN snap s ON s.g = lower(trim(m.job_id_guid))),
inserts AS (
  SELECT (SELECT max(job_id) FROM monitored_jobs) + row_number() OVER (ORDER BY g) AS job_id,
         g AS job_id_guid, name AS job_name, date_created AS job_create_datetime,
         date_modified AS job_last_modified_datetime, cat AS job_category_name,
         CAST(NULL AS VARCHAR) AS job_alert_send_sms, CAST(NULL AS VARCHAR) AS job_alert_send_email,
         CAST(NULL AS VARCHAR) AS job_alert_ticket_register, enabled AS is_enabled, false AS is_deleted
  FROM snap WHERE g NOT IN (SELECT lower(trim(job_id_guid)) FROM monitored_jobs))
SELECT job_id_guid, job_id FROM inserts
