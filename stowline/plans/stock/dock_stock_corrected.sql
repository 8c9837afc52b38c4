-- uses: dock_matches
SELECT *
FROM dock_matches
QUALIFY row_number() OVER (PARTITION BY inventory_summary_id ORDER BY storage_unit_id) = 1
