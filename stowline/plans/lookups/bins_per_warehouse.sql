-- uses: bins_in_use
SELECT
  sku,
  count(*) FILTER (location_type_id = 6) AS reno,
  count(*) FILTER (location_type_id = 8) AS indy,
  count(*) FILTER (location_type_id = 9) AS indy_putaway,
  count(*) FILTER (location_type_id IN (1, 2, 3, 4, 7)) AS brooklyn
FROM bins_in_use
WHERE sku IS NOT NULL
GROUP BY sku
HAVING reno + indy + indy_putaway + brooklyn > 0
