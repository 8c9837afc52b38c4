SELECT
  sku,
  CASE location_type_id
    WHEN 6 THEN 'Reno'
    WHEN 8 THEN 'Indy'
    WHEN 9 THEN 'Indy Putaway'
    ELSE 'Brooklyn'
  END AS warehouse,
  count(*) AS bins,
  sum(quantity)::BIGINT AS units
FROM inventory_summary
WHERE sku IS NOT NULL AND loc_max_units <> 0 AND location_type_id IN (1, 2, 3, 4, 6, 7, 8, 9)
GROUP BY sku, warehouse
