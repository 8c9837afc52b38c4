WITH calendar AS (
  SELECT DATE '2024-01-09' + range::INT AS backlog_day FROM range(366)
),
stays AS (
  SELECT
    authorized::DATE AS day_in,
    shipped_date::DATE AS day_out,
    shipment_id IN (SELECT shipment_id FROM exporting_flags WHERE work_type_id = 38) AS flagged
  FROM shipment
  WHERE is_cancelled = 0 AND (shipped_date IS NULL OR shipped_date >= authorized)
)
SELECT
  backlog_day,
  count(*) FILTER (day_in = backlog_day) AS n_authorized,
  count(*) FILTER (day_out = backlog_day) AS n_shipped,
  count(day_in) FILTER (day_out IS DISTINCT FROM backlog_day) AS n_open,
  count(day_in) FILTER (day_out IS DISTINCT FROM backlog_day AND flagged) AS n_open_flagged
FROM calendar
LEFT JOIN stays ON backlog_day BETWEEN day_in AND coalesce(day_out, DATE '9999-12-31')
GROUP BY backlog_day
