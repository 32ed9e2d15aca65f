-- Rows, distinct whole rows and extra copies of every raw table.
SELECT 'shop_countries' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_countries)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_countries)) AS extra_copies FROM shop_countries
UNION ALL
SELECT 'shop_cities' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_cities)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_cities)) AS extra_copies FROM shop_cities
UNION ALL
SELECT 'shop_users' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_users)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_users)) AS extra_copies FROM shop_users
UNION ALL
SELECT 'shop_products' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products)) AS extra_copies FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS extra_copies FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS extra_copies FROM shop_order_items
UNION ALL
SELECT 'wms_carriers' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_carriers)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_carriers)) AS extra_copies FROM wms_carriers
UNION ALL
SELECT 'wms_warehouses' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_warehouses)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_warehouses)) AS extra_copies FROM wms_warehouses
UNION ALL
SELECT 'wms_shipments' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_shipments)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_shipments)) AS extra_copies FROM wms_shipments
UNION ALL
SELECT 'wms_inventory' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_inventory)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_inventory)) AS extra_copies FROM wms_inventory
UNION ALL
SELECT 'wms_returns' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_returns)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wms_returns)) AS extra_copies FROM wms_returns
