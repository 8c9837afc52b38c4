SELECT shipment_id, strftime(COLUMNS('authorized|_date$'), '%m/%d/%y') FROM shipment
