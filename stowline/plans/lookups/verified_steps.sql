SELECT id, created_admin_id, completed_admin_id
FROM inventory_transaction
WHERE created_admin_id IN (SELECT id FROM administrators)
  AND completed_admin_id IN (SELECT id FROM administrators)
