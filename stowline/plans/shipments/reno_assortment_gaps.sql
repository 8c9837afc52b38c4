-- uses: coverage_lines
WITH gaps AS (
  SELECT sku, count(*) OVER (PARTITION BY shipment_id) AS missing
  FROM coverage_lines
  WHERE reno_enable IS DISTINCT FROM 1
  GROUP BY shipment_id, sku
)
SELECT sku, count(*) AS shipments, count(*) FILTER (missing = 1) AS shipments_unlocked
FROM gaps
GROUP BY sku
