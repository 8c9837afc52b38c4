SELECT *
FROM inventory_summary AS stock
SEMI JOIN wh_storage_unit ON inventory_summary_id = stock.id AND parent_storage_unit_id = 384698
