SELECT
  unit.id AS unit_id,
  parent.id AS parent_id,
  parent.name AS parent_name,
  grandparent.id AS grandparent_id,
  grandparent.name AS grandparent_name
FROM wh_storage_unit AS unit
LEFT JOIN wh_storage_unit AS parent ON parent.id = unit.parent_storage_unit_id
LEFT JOIN wh_storage_unit AS grandparent ON grandparent.id = parent.parent_storage_unit_id
