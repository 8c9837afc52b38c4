SELECT * FROM wh_storage_unit
