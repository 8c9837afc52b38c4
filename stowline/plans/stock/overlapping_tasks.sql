WITH spans AS (
  SELECT *, coalesce(completed_date, TIMESTAMP '2025-01-08 12:00:00') AS ended
  FROM inventory_work_queue
  WHERE cancelled_date IS NULL AND started_date < ended
)
SELECT
  a.id AS first_task_id,
  b.id AS second_task_id,
  container_key,
  sku,
  epoch(least(a.ended, b.ended) - greatest(a.started_date, b.started_date)) AS overlap_seconds
FROM spans AS a
JOIN spans AS b USING (container_key, sku)
WHERE a.id < b.id AND overlap_seconds > 0
