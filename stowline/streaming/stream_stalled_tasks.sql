-- uses: open_tasks
WITH activity AS (
  SELECT
    task_id,
    greatest(started_date, max(created_date)) AS last_activity,
    (SELECT max(created_date) FROM inventory_transaction) AS clock,
    count(id) AS scans
  FROM open_tasks
  LEFT JOIN inventory_transaction ON inventory_work_queue_id = task_id
  GROUP BY task_id, started_date
)
SELECT task_id, last_activity, epoch(clock - last_activity) / 3600 AS idle_hours, scans
FROM activity
WHERE idle_hours > 24
