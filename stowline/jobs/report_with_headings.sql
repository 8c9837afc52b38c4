-- uses: pending_inventory_report
SELECT
  * RENAME (
    shipment_id AS "SHIPMENT_ID",
    priority_code AS "PRIORITY_CODE_1",
    work_type AS "WORK_TYPE",
    requested_ship_method AS "REQUESTED_SHIP_METHOD",
    expected_delivery_date AS "EXPECTED_DELIVERY_DATE",
    expected_days_in_transit AS "EXPECTED_DAYS_IN_TRANSIT",
    authorized_date AS "AUTHORIZED_date",
    age_in_days AS "AGE_IN_DAYS",
    authorized_time AS "AUTHORIZED_time",
    is_gift AS "IS_GIFT?",
    master_inventory AS "Master Inventory",
    dock_transit_to_reno AS "Dock Transit To Reno",
    reno_staging AS "Reno Staging",
    reno AS "Reno",
    indy_transit AS "Indy Transit",
    indy_stage AS "Indy Stage",
    indy AS "Indy",
    indy_putaway AS "Indy Putaway",
    bk_docks AS "BK Docks",
    brooklyn AS "Brooklyn"
  )
FROM pending_inventory_report
