-- uses: baskets, shelf_stock
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY sku) AS n FROM baskets LEFT JOIN shelf_stock USING (sku)
)
SELECT
  a.sku AS sku_a,
  b.sku AS sku_b,
  count(*) AS shipments,
  count(*) * (SELECT count(DISTINCT shipment_id) FROM baskets) / (a.n * b.n) AS lift,
  bool_or(
    (a.brooklyn > 0 AND b.brooklyn > 0 OR a.indy > 0 AND b.indy > 0 OR a.reno > 0 AND b.reno > 0)
    IS TRUE
  ) AS stocked_together
FROM members AS a
JOIN members AS b ON a.shipment_id = b.shipment_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n
HAVING count(*) >= 3
