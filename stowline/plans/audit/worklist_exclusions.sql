WITH judged AS (
  SELECT DISTINCT
    flag.shipment_id,
    CASE
      WHEN s.shipment_id IS NULL THEN 'no_shipment'
      WHEN shipped_date IS NOT NULL THEN 'shipped'
      WHEN imported_date IS NOT NULL THEN 'imported'
      WHEN list_max(s.flags) <> 0 OR list_min(s.flags) <> 0 THEN 'shipment_flag'
      WHEN list_count(s.flags) < 5 THEN 'shipment_flag_null'
      WHEN o.order_id IS NULL THEN 'no_order'
      WHEN list_max(o.flags) <> 0 OR list_min(o.flags) <> 0 THEN 'order_flag'
      WHEN list_count(o.flags) < 3 THEN 'order_flag_null'
      WHEN (date_created > TIMESTAMP '2024-01-09 12:00:00') IS NOT TRUE THEN 'order_age'
      WHEN (flag.shipment_id IN (SELECT shipment_id FROM shipment_lookup)) IS NOT TRUE
        THEN 'no_lookup'
      WHEN (flag.shipment_id IN (SELECT shipment_id FROM shipment_skus)) IS NOT TRUE
        THEN 'no_lines'
    END AS reason
  FROM exporting_flags AS flag
  LEFT JOIN (
    SELECT *, [is_backorder, is_drop_ship, is_cancelled, is_hold, is_temp_hold] AS flags
    FROM shipment
  ) AS s ON s.shipment_id = flag.shipment_id
  LEFT JOIN (
    SELECT *, [is_cancelled, is_hold, is_temp_hold] AS flags FROM customer_order
  ) AS o ON o.order_id = s.order_id
  WHERE work_type_id = 38 AND flag.shipment_id IS NOT NULL
)
SELECT * FROM judged WHERE reason IS NOT NULL
