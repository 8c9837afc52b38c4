-- uses: shipment_lines, shipment_worklist_corrected, inventory_position_corrected
SELECT *
FROM shipment_lines
JOIN shipment_worklist_corrected USING (shipment_id)
LEFT JOIN inventory_position_corrected USING (sku)
