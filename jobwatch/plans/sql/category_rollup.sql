-- Failed outcomes per catalog job, per category and in total.
WITH h AS (SELECT DISTINCT * FROM job_history),
per_job AS (
  SELECT COALESCE(k.name, '') AS job_category_name, lower(trim(c.job_id)) AS job_id_guid, count(*) AS failures
  FROM h JOIN job_catalog c ON lower(trim(c.job_id)) = lower(trim(h.job_id))
  LEFT JOIN job_categories k ON k.category_id = c.category_id
  WHERE h.step_id = 0 AND h.run_status = 0 GROUP BY 1, 2)
SELECT 'job' AS level, job_category_name, job_id_guid, failures FROM per_job
UNION ALL
SELECT 'category', job_category_name, NULL, sum(failures) FROM per_job GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, COALESCE(sum(failures), 0) FROM per_job
