WITH paused AS (
  SELECT
    created_admin_id AS admin_id,
    created_date,
    quantity,
    created_date - lag(created_date) OVER (PARTITION BY created_admin_id ORDER BY created_date)
      > INTERVAL 30 MINUTE AS after_pause
  FROM inventory_transaction
  WHERE created_date IS NOT NULL AND created_admin_id IN (SELECT id FROM administrators)
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY admin_id ORDER BY created_date) AS nth
  FROM paused
)
SELECT
  admin_id,
  min(created_date) AS first_scan,
  max(created_date) AS last_scan,
  count(*) AS scans,
  coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY admin_id, nth
