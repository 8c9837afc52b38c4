SELECT
  shipment_id,
  sku,
  coalesce(shown.n, 0) AS view_rows,
  coalesce(ordered.n, 0) AS order_rows,
  CASE
    WHEN ordered.n IS NULL THEN 'view_only'
    WHEN shown.n IS NULL THEN 'order_only'
    ELSE 'count_differs'
  END AS status
FROM (SELECT shipment_id, sku, count(*) AS n FROM shipment_skus GROUP BY ALL) AS shown
FULL JOIN (SELECT shipment_id, sku, count(*) AS n FROM order_shipment_sku GROUP BY ALL) AS ordered
  USING (shipment_id, sku)
WHERE shipment_id IS NOT NULL AND sku IS NOT NULL AND view_rows <> order_rows
