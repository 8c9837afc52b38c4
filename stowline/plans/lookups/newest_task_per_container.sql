SELECT *
FROM inventory_work_queue
WHERE container_key IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY container_key)
