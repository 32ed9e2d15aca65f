-- Delivered lines, units and amount per product category, over the sales-line fact.
SELECT category, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(line_amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT oi.product_id, p.title AS product_title, p.category, oi.quantity, CAST(oi.quantity * oi.unit_price AS DECIMAL(18,2)) AS line_amount, (o.status = 'delivered') AS is_delivered FROM shop_order_items oi JOIN shop_orders o ON o.id = oi.order_id JOIN shop_users u ON u.id = o.user_id JOIN shop_products p ON p.id = oi.product_id LEFT JOIN shop_cities ci ON ci.id = o.city_id LEFT JOIN shop_countries co ON co.iso_code = o.country_iso) s WHERE is_delivered GROUP BY category
