SELECT order_id, date_created, count(*) AS shipments
FROM customer_order
JOIN shipment USING (order_id)
GROUP BY ALL
HAVING shipments > 1
