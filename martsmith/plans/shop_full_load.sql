-- Rows copied into each raw shop table: every source row.
SELECT 'countries' AS table_name, COUNT(*) AS rows FROM shop_countries
UNION ALL
SELECT 'cities' AS table_name, COUNT(*) AS rows FROM shop_cities
UNION ALL
SELECT 'users' AS table_name, COUNT(*) AS rows FROM shop_users
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows FROM shop_products
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) AS rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows FROM shop_order_items
