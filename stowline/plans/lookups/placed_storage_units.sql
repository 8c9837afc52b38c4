SELECT * FROM wh_storage_unit WHERE parent_storage_unit_id <> 41179
