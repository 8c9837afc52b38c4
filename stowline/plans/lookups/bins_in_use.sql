SELECT * FROM inventory_summary WHERE loc_max_units <> 0
