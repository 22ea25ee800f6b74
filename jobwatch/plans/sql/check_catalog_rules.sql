-- Violations in the scheduler catalog.
WITH c AS (SELECT *, lower(trim(job_id)) AS k FROM job_catalog)
SELECT DISTINCT * FROM (
  SELECT k AS key, 'not_null' AS rule, 'name' AS "column" FROM c WHERE name IS NULL
  UNION ALL SELECT k, 'not_null', 'enabled' FROM c WHERE enabled IS NULL
  UNION ALL SELECT k, 'not_null', 'date_created' FROM c WHERE date_created IS NULL
  UNION ALL SELECT k, 'not_null', 'date_modified' FROM c WHERE date_modified IS NULL
  UNION ALL SELECT k, 'length', 'name' FROM c WHERE length(name) > 128
  UNION ALL SELECT k, 'duplicate_key', 'job_id' FROM c GROUP BY k HAVING count(*) > 1
  UNION ALL SELECT k, 'foreign_key', 'category_id' FROM c
            WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM job_categories))
