-- uses: pending_demand, scarce_skus
WITH RECURSIVE contested AS (
  SELECT shipment_id, sku FROM pending_demand SEMI JOIN scarce_skus USING (sku)
),
ties AS (
  SELECT DISTINCT a.sku, b.sku AS other FROM contested AS a JOIN contested AS b USING (shipment_id)
),
reach AS (
  SELECT sku, min(shipment_id) AS shipment_id FROM contested GROUP BY sku
  UNION
  SELECT other, shipment_id FROM reach JOIN ties USING (sku)
)
SELECT DISTINCT
  shipment_id,
  group_id,
  count(DISTINCT shipment_id) OVER (PARTITION BY group_id) AS group_shipments,
  count(DISTINCT sku) OVER (PARTITION BY group_id) AS group_skus
FROM contested
JOIN (SELECT sku, min(shipment_id) AS group_id FROM reach GROUP BY sku) USING (sku)
