-- uses: coverage_lines
WITH at_indy AS (
  SELECT sku FROM inventory_summary WHERE location_type_id = 8 AND quantity > 1
)
SELECT
  shipment_id,
  count(DISTINCT sku) AS n_skus,
  bool_and((reno_enable = 1) IS TRUE) AS reno_covered,
  bool_and((sku IN (SELECT sku FROM at_indy)) IS TRUE) AS indy_covered
FROM coverage_lines
GROUP BY shipment_id
