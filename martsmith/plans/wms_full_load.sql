-- Rows copied into each raw warehouse table.
SELECT 'wms_carriers' AS table_name, COUNT(*) AS rows FROM wms_carriers
UNION ALL
SELECT 'wms_warehouses' AS table_name, COUNT(*) AS rows FROM wms_warehouses
UNION ALL
SELECT 'wms_shipments' AS table_name, COUNT(*) AS rows FROM wms_shipments
UNION ALL
SELECT 'wms_inventory' AS table_name, COUNT(*) AS rows FROM wms_inventory
UNION ALL
SELECT 'wms_returns' AS table_name, COUNT(*) AS rows FROM wms_returns
