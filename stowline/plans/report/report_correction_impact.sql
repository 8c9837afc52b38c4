-- uses: pending_inventory_report, pending_inventory_report_corrected
WITH by_sku AS (
  SELECT
    corrected,
    shipment_id,
    sku,
    all_reno_skus,
    all_indy_skus,
    description,
    [dock_transit_to_reno, reno_staging, indy_transit, indy_stage, bk_docks] AS docks,
    count(*) AS n
  FROM (
    SELECT false AS corrected, * FROM pending_inventory_report
    UNION ALL
    SELECT true, * FROM pending_inventory_report_corrected
  )
  GROUP BY ALL
)
SELECT
  a.shipment_id,
  sum(a.n)::BIGINT AS original_rows,
  sum(b.n)::BIGINT AS corrected_rows,
  bool_or(a.all_reno_skus <> b.all_reno_skus) AS reno_flag_changed,
  bool_or(a.all_indy_skus <> b.all_indy_skus) AS indy_flag_changed,
  count(*) FILTER (a.docks IS DISTINCT FROM b.docks) AS inflated_skus,
  count(*) FILTER (a.description IS NULL AND b.description IS NOT NULL) AS restored_descriptions
FROM by_sku AS a
JOIN by_sku AS b ON a.shipment_id = b.shipment_id AND a.sku IS NOT DISTINCT FROM b.sku
WHERE b.corrected AND NOT a.corrected
GROUP BY a.shipment_id
