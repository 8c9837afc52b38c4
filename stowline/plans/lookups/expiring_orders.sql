-- uses: recent_orders
SELECT order_id, date_created + INTERVAL 365 DAY AS expires
FROM recent_orders
WHERE [is_cancelled, is_hold, is_temp_hold] = [0, 0, 0]
  AND expires <= TIMESTAMP '2025-02-07 12:00:00'
