SELECT * FROM customer_order WHERE date_created > TIMESTAMP '2024-01-09 12:00:00'
