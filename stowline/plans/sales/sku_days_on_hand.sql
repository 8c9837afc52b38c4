-- uses: shelf_stock
WITH daily AS (
  SELECT sku, authorized::DATE AS sold_on, sum(quantity) AS units
  FROM shipment_skus
  JOIN shipment USING (shipment_id)
  WHERE quantity > 0
    AND is_cancelled = 0
    AND sold_on BETWEEN DATE '2024-09-10' AND DATE '2025-01-08'
  GROUP BY ALL
),
runs AS (
  SELECT a.sku, sum(b.units)::BIGINT AS peak_units, a.sold_on AS peak_start
  FROM daily AS a
  JOIN daily AS b ON a.sku = b.sku AND b.sold_on BETWEEN a.sold_on AND a.sold_on + 2
  GROUP BY ALL
)
SELECT runs.*, on_hand, 3 * on_hand / peak_units AS days_on_hand
FROM runs
JOIN shelf_stock USING (sku)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY peak_units DESC, peak_start) = 1
