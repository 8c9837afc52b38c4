-- uses: open_tasks
SELECT task_id, epoch(TIMESTAMP '2025-01-08 12:00:00' - started_date) AS seconds FROM open_tasks
