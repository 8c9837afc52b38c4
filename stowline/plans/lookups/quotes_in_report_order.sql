SELECT strftime(expected_delivery_date, '%m/%d/%y') AS due, shipment_id
FROM shipment_lookup
ORDER BY due NULLS LAST, shipment_id NULLS LAST
