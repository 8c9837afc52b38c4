-- uses: stocked_demands
SELECT sku, sum(demand) - on_hand AS shortage
FROM stocked_demands
WHERE is_backorder = 0
GROUP BY sku, on_hand
HAVING shortage > 0
