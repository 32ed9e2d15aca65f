-- Ids on more than one row of a raw table, with copies and distinct whole-row versions.
SELECT 'shop_countries' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_countries t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_cities' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_cities t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_users' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_users t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_products' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_products t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_orders t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_order_items' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM shop_order_items t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wms_carriers' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM wms_carriers t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wms_warehouses' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM wms_warehouses t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wms_shipments' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM wms_shipments t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wms_inventory' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM wms_inventory t GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wms_returns' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) AS versions
FROM wms_returns t GROUP BY id HAVING COUNT(*) > 1
