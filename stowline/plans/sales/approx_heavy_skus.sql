SELECT sku, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM shipment_skus
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY estimated_lines * 200 >= total_lines
