SELECT unit.id AS unit_id, base.id AS base_id, base.parent_storage_unit_id AS place_id, spot.name
  AS place
FROM wh_storage_unit AS unit
JOIN wh_storage_unit AS base ON base.id = unit.parent_storage_unit_id
LEFT JOIN wh_storage_unit AS spot ON spot.id = base.parent_storage_unit_id
WHERE unit.inventory_summary_id IS NOT NULL AND base.inventory_summary_id IS NOT NULL
  AND unit.id <> base.id
