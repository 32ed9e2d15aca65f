-- Users who never placed an order.
SELECT u.id AS user_id, u.email, u.registered_at FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)
