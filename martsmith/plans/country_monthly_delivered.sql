-- Delivered orders and amount per country name and month, over the order fact.
SELECT country_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS amount
FROM (SELECT o.id AS order_id, o.status, (o.status = 'delivered') AS is_delivered, o.total_amount, CAST(o.created_at AS DATE) AS order_date, co.name AS country_name FROM shop_orders o JOIN shop_users u ON u.id = o.user_id LEFT JOIN shop_cities ci ON ci.id = o.city_id LEFT JOIN shop_countries co ON co.iso_code = o.country_iso) m WHERE is_delivered GROUP BY ALL
