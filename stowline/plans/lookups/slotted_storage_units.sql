SELECT * FROM wh_storage_unit WHERE length(loc1) > 0
