SELECT * FROM inventory_work_queue WHERE work_type_id IN (1, 4, 9, 10) OR end_location IS NOT NULL
