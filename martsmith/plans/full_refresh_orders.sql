-- raw.orders after a full refresh: every source order row, unchanged.
SELECT * FROM shop_orders
