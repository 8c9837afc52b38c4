-- uses: shipment_lines, shipment_worklist, inventory_position
SELECT *
FROM shipment_lines
JOIN shipment_worklist USING (shipment_id)
LEFT JOIN inventory_position USING (sku)
