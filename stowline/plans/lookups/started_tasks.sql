SELECT * FROM inventory_work_queue WHERE started_date IS NOT NULL
