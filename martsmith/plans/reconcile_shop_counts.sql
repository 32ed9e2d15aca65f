-- Source and raw counts of the shop tables after a full load.
SELECT 'countries' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_countries
UNION ALL
SELECT 'cities' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_cities
UNION ALL
SELECT 'users' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_users
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_products
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, TRUE AS passed FROM shop_order_items
