-- Order fact without the refresh time: every order of a known user with place names.
SELECT o.id AS order_id, o.user_id, u.email, u.full_name, o.status,
       (o.status = 'delivered') AS is_delivered, o.total_amount,
       CAST(o.created_at AS DATE) AS order_date, o.created_at, o.city_id,
       ci.name AS city_name, o.country_iso, co.name AS country_name, o.order_lat, o.order_lon
FROM shop_orders o
JOIN shop_users u ON u.id = o.user_id
LEFT JOIN shop_cities ci ON ci.id = o.city_id
LEFT JOIN shop_countries co ON co.iso_code = o.country_iso
