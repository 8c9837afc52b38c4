-- uses: dock_matches, slotted_locations
WITH totals AS (
  SELECT dock, sku, sum(units) AS units FROM dock_matches GROUP BY dock, sku
)
SELECT dock, sku, sum(units)::BIGINT AS units
FROM totals
LEFT JOIN (SELECT sku, unnest(fwd_zones) FROM sku_master) USING (sku)
LEFT JOIN (SELECT sku FROM slotted_locations WHERE location_type_id = 1) USING (sku)
LEFT JOIN (SELECT sku FROM slotted_locations WHERE location_type_id = 7) USING (sku)
GROUP BY dock, sku
