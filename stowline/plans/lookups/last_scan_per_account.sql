SELECT created_admin_id, max(created_date) AS last_scan FROM inventory_transaction GROUP BY ALL
