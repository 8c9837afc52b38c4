WITH stock AS (
  SELECT container_key, sku, sum(coalesce(quantity, 0)) AS amount
  FROM inventory_summary
  WHERE container_key IS NOT NULL AND sku IS NOT NULL
  GROUP BY ALL
),
moves AS (
  SELECT *
  FROM inventory_work_queue
  SEMI JOIN stock USING (container_key, sku)
  WHERE started_date IS NOT NULL
    AND coalesce(completed_date, cancelled_date) IS NULL
    AND quantity > 0
    AND end_location <> ''
),
entries AS (
  SELECT container_key, sku, amount, false AS moved FROM stock
  UNION ALL SELECT container_key, sku, -quantity, true FROM moves
  UNION ALL SELECT end_location, sku, quantity, true FROM moves
)
SELECT
  container_key,
  sku,
  sum(amount)::BIGINT AS units,
  CASE
    WHEN bool_and(moved) THEN 'inserted'
    WHEN sum(amount) FILTER (moved) <> 0 THEN 'updated'
    ELSE 'unchanged'
  END AS outcome
FROM entries
GROUP BY container_key, sku
HAVING units <> 0 OR NOT bool_or(moved)
