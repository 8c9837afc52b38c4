-- uses: pending_demand
WITH queue AS (
  SELECT *, sum(demand) OVER (PARTITION BY sku ORDER BY authorized NULLS LAST, shipment_id) AS upto
  FROM pending_demand
),
bins AS (
  SELECT *, sum(quantity) OVER (PARTITION BY sku ORDER BY id) AS upto
  FROM inventory_summary
  WHERE quantity > 0 AND loc_max_units <> 0 AND location_type_id IN (1, 2, 3, 4, 6, 7, 8)
)
SELECT
  shipment_id,
  sku,
  id AS inventory_summary_id,
  (least(queue.upto, bins.upto) - greatest(queue.upto - demand, bins.upto - quantity))::BIGINT
    AS units
FROM queue
JOIN bins USING (sku)
WHERE units > 0
