WITH shipments AS (
  SELECT
    order_id,
    shipped_date,
    CASE
      WHEN shipped_date IS NOT NULL THEN 'shipped'
      WHEN is_cancelled = 1 THEN 'cancelled'
      ELSE 'open'
    END AS state,
    shipment_id IN (SELECT shipment_id FROM exporting_flags WHERE work_type_id = 38) AS flagged,
    (
      SELECT sum(quantity)
      FROM shipment_skus AS line
      WHERE line.shipment_id = shipment.shipment_id AND quantity > 0
    ) AS units
  FROM shipment
)
SELECT
  order_id,
  count(*) FILTER (state = 'shipped') AS n_shipped,
  count(*) FILTER (state = 'cancelled') AS n_cancelled,
  count(*) FILTER (state = 'open') AS n_open,
  count(*) FILTER (state = 'open' AND flagged) AS n_flagged,
  coalesce(sum(units) FILTER (state = 'open'), 0)::BIGINT AS open_units,
  max(shipped_date) AS last_shipped
FROM customer_order
LEFT JOIN shipments USING (order_id)
GROUP BY order_id
