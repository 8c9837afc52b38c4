-- uses: open_tasks
SELECT id, container_key, sku, stock.quantity, count(*) AS tasks
FROM inventory_summary AS stock
JOIN open_tasks USING (container_key, sku)
GROUP BY ALL
