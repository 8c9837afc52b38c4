WITH noons AS (
  SELECT TIMESTAMP '2025-01-01 12:00:00' + to_days(range::INT) AS noon FROM range(8)
),
listed AS (
  SELECT noon::DATE AS snapshot_day, shipment_id
  FROM shipment AS s
  JOIN customer_order AS o USING (order_id)
  JOIN noons ON date_created <= noon AND date_created > noon - INTERVAL 365 DAY
  WHERE (least(imported_date, shipped_date) <= noon) IS NOT TRUE
    AND [is_backorder, is_drop_ship, s.is_cancelled, s.is_hold, s.is_temp_hold] = [0, 0, 0, 0, 0]
    AND [o.is_cancelled, o.is_hold, o.is_temp_hold] = [0, 0, 0]
    AND shipment_id IN (SELECT shipment_id FROM exporting_flags WHERE work_type_id = 38)
    AND shipment_id IN (SELECT shipment_id FROM shipment_lookup)
)
SELECT snapshot_day, shipment_id, if(count(*) = 2, 'stayed', min(seen)) AS movement
FROM (
  SELECT snapshot_day, shipment_id, 'entered' AS seen FROM listed
  UNION ALL
  SELECT snapshot_day + 1, shipment_id, 'left' FROM listed
)
WHERE snapshot_day BETWEEN DATE '2025-01-02' AND DATE '2025-01-08'
GROUP BY snapshot_day, shipment_id
