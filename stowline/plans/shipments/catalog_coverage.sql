-- uses: coverage_lines
SELECT
  shipment_id,
  count(DISTINCT sku) AS n_skus,
  sum(reno_enable)::BIGINT AS n_enabled,
  (n_skus = n_enabled) IS TRUE AS covered
FROM coverage_lines
GROUP BY shipment_id
