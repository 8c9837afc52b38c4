SELECT DISTINCT
  * REPLACE (
    strftime(expected_delivery_date, '%m/%d/%y') AS expected_delivery_date,
    strftime(expected_send_date, '%m/%d/%y') AS expected_send_date
  )
FROM shipment_lookup
