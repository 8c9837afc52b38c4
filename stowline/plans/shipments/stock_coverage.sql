-- uses: coverage_lines
SELECT
  shipment_id,
  count(DISTINCT sku) AS n_skus,
  sum(score)::BIGINT AS n_enabled,
  (n_skus = n_enabled) IS TRUE AS covered
FROM coverage_lines
LEFT JOIN (
  SELECT sku, ((quantity > 1) IS TRUE)::INT AS score
  FROM inventory_summary
  WHERE location_type_id = 8
) USING (sku)
GROUP BY shipment_id
