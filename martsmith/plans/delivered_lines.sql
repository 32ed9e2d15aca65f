-- Lines of delivered orders that have both coordinates.
SELECT o.id AS order_id, o.user_id, o.total_amount, o.city_id, o.country_iso,
       o.order_lat, o.order_lon, oi.quantity
FROM shop_orders o JOIN shop_order_items oi ON oi.order_id = o.id
WHERE o.status = 'delivered' AND o.order_lat IS NOT NULL AND o.order_lon IS NOT NULL
