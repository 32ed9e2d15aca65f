-- Delivered orders with no shipment record.
SELECT DISTINCT o.id AS order_id, o.user_id, o.created_at FROM shop_orders o
WHERE o.status = 'delivered' AND NOT EXISTS (SELECT 1 FROM wms_shipments s WHERE s.order_id = o.id)
