SELECT * FROM inventory_work_queue WHERE end_location IS NULL OR end_location = ''
