-- Raw order rows against order-fact rows.
SELECT 'orders count' AS check_name, CAST(e AS DECIMAL(20,2)) AS expected, CAST(a AS DECIMAL(20,2)) AS actual, COALESCE(e = a, FALSE) AS passed FROM (SELECT (SELECT COUNT(*) FROM shop_orders) AS e, (SELECT COUNT(*) FROM (SELECT o.id FROM shop_orders o JOIN shop_users u ON u.id = o.user_id LEFT JOIN shop_cities ci ON ci.id = o.city_id LEFT JOIN shop_countries co ON co.iso_code = o.country_iso)) AS a)
