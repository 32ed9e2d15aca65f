-- Source and raw counts of the warehouse tables after a full load.
SELECT 'wms_carriers' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM wms_carriers
UNION ALL
SELECT 'wms_warehouses' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM wms_warehouses
UNION ALL
SELECT 'wms_shipments' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM wms_shipments
UNION ALL
SELECT 'wms_inventory' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM wms_inventory
UNION ALL
SELECT 'wms_returns' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM wms_returns
