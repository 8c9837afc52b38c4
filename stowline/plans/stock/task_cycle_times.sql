WITH durations AS (
  SELECT
    work_type_id,
    date_trunc('month', completed_date)::DATE AS month_start,
    epoch(completed_date - started_date) / 60 AS minutes
  FROM inventory_work_queue
  WHERE work_type_id IS NOT NULL AND cancelled_date IS NULL AND completed_date >= started_date
)
SELECT
  work_type_id,
  month_start,
  count(*) AS tasks,
  avg(minutes) AS mean_minutes,
  list_sort(list(minutes))[(count(*) + 1) // 2] AS median_minutes,
  list_sort(list(minutes))[(count(*) * 9 + 9) // 10] AS p90_minutes
FROM durations
GROUP BY work_type_id, month_start
