-- Sales-line fact without the refresh time.
SELECT oi.id AS order_item_id, oi.order_id, o.user_id, u.email, u.full_name,
       o.status AS order_status, (o.status = 'delivered') AS is_delivered,
       CAST(o.created_at AS DATE) AS order_date, o.created_at AS order_created_at,
       oi.product_id, p.title AS product_title, p.category, p.subcategory, p.brand, p.color,
       p.sizes, p.material, oi.quantity, oi.unit_price,
       CAST(oi.quantity * oi.unit_price AS DECIMAL(18,2)) AS line_amount,
       o.city_id, ci.name AS city_name, o.country_iso, co.name AS country_name,
       o.order_lat, o.order_lon
FROM shop_order_items oi
JOIN shop_orders o ON o.id = oi.order_id
JOIN shop_users u ON u.id = o.user_id
JOIN shop_products p ON p.id = oi.product_id
LEFT JOIN shop_cities ci ON ci.id = o.city_id
LEFT JOIN shop_countries co ON co.iso_code = o.country_iso
