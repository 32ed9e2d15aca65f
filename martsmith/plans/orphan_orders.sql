-- Order rows whose user is NULL or unknown.
SELECT o.id AS order_id, o.user_id, o.status, o.total_amount, o.created_at,
       (o.status = 'delivered') AS is_delivered
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
