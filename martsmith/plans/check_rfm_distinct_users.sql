-- Distinct delivered user ids against RFM customer rows.
SELECT 'RFM customers count' AS check_name, CAST(e AS DECIMAL(20,2)) AS expected, CAST(a AS DECIMAL(20,2)) AS actual, COALESCE(e = a, FALSE) AS passed FROM (SELECT (SELECT COUNT(DISTINCT user_id) FROM shop_orders WHERE status = 'delivered') AS e, (SELECT COUNT(*) FROM (SELECT b.user_id, b.monetary FROM (SELECT user_id, CAST(SUM(total_amount) AS DECIMAL(14,2)) AS monetary FROM shop_orders WHERE status = 'delivered' GROUP BY user_id) b JOIN shop_users u ON u.id = b.user_id)) AS a)
