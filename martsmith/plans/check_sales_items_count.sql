-- Raw order lines against sales-line fact rows.
SELECT 'sales items count' AS check_name, CAST(e AS DECIMAL(20,2)) AS expected, CAST(a AS DECIMAL(20,2)) AS actual, COALESCE(e = a, FALSE) AS passed FROM (SELECT (SELECT COUNT(*) FROM shop_order_items) AS e, (SELECT COUNT(*) FROM (SELECT oi.id FROM shop_order_items oi JOIN shop_orders o ON o.id = oi.order_id JOIN shop_users u ON u.id = o.user_id JOIN shop_products p ON p.id = oi.product_id LEFT JOIN shop_cities ci ON ci.id = o.city_id LEFT JOIN shop_countries co ON co.iso_code = o.country_iso)) AS a)
