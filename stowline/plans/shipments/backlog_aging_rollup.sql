-- uses: review_queue
WITH backlog AS (
  SELECT
    (
      SELECT coalesce(min(upper(trim(priority_code, ' '))), 'none')
      FROM exporting_flags AS flag
      WHERE flag.shipment_id = queue.shipment_id
        AND work_type_id = 38
        AND trim(priority_code, ' ') <> ''
    ) AS priority,
    epoch(TIMESTAMP '2025-01-08 12:00:00' - authorized) / 86400 AS age,
    CASE
      WHEN age < 7 THEN 'under_7'
      WHEN age < 30 THEN 'under_30'
      WHEN age < 120 THEN 'under_120'
      WHEN age >= 120 THEN '120_plus'
      ELSE 'unknown'
    END AS age_band,
    (
      SELECT coalesce(sum(quantity), 0)
      FROM shipment_skus AS line
      WHERE line.shipment_id = queue.shipment_id AND quantity > 0
    ) AS units
  FROM review_queue AS queue
  WHERE is_backorder = 0
)
SELECT
  coalesce(priority, 'all') AS priority,
  coalesce(age_band, 'all') AS age_band,
  count(*) AS shipments,
  sum(units)::BIGINT AS units
FROM backlog
GROUP BY CUBE (backlog.priority, backlog.age_band)
HAVING count(*) > 0
