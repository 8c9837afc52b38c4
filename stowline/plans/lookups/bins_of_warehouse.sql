-- uses: bins_in_use
SELECT * FROM bins_in_use WHERE sku IS NOT NULL AND location_type_id IN (1, 2, 3, 4, 7)
