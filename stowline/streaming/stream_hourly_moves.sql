SELECT
  date_trunc('hour', created_date) AS hour_start,
  work_type_id,
  count(*) AS scans,
  coalesce(sum(step.quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * EXCLUDE (id) FROM inventory_transaction) AS step
JOIN inventory_work_queue AS task ON task.id = inventory_work_queue_id
WHERE created_date IS NOT NULL AND work_type_id IS NOT NULL
GROUP BY hour_start, work_type_id
