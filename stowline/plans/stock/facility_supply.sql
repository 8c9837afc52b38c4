-- uses: inventory_position_corrected
SELECT sku, 'Brooklyn' AS facility, brooklyn AS on_hand, bk_docks AS inbound
FROM inventory_position_corrected
UNION ALL
SELECT sku, 'Indy', indy, indy_transit + indy_stage + indy_putaway
FROM inventory_position_corrected
UNION ALL
SELECT sku, 'Reno', reno, dock_transit_to_reno + reno_staging
FROM inventory_position_corrected
