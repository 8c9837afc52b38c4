-- uses: unexported_shipments
SELECT DISTINCT shipment_id, requested_ship_method
FROM unexported_shipments
LEFT JOIN shipment_lookup USING (shipment_id)
