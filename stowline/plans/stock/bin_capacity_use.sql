WITH containers AS (
  SELECT
    location_type_id,
    sum(coalesce(quantity, 0)) AS units,
    max(loc_max_units) AS capacity,
    count(DISTINCT sku) AS skus
  FROM inventory_summary
  WHERE location_type_id IS NOT NULL AND container_key IS NOT NULL AND loc_max_units > 0
  GROUP BY location_type_id, container_key
)
SELECT
  location_type_id,
  count(*) AS containers,
  count(*) FILTER (units <= 0) AS empty_containers,
  count(*) FILTER (units > capacity) AS overfull_containers,
  count(*) FILTER (skus > 1) AS mixed_containers,
  sum(units) / sum(capacity) AS fill_ratio
FROM containers
GROUP BY location_type_id
