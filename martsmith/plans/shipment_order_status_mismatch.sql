-- Shipment and order row pairs whose delivery states disagree.
SELECT s.id AS shipment_id, s.order_id, s.status AS shipment_status, o.status AS order_status
FROM wms_shipments s JOIN shop_orders o ON o.id = s.order_id
WHERE (lower(trim(s.status)) = 'delivered' AND o.status IS DISTINCT FROM 'delivered')
   OR (o.status = 'delivered' AND lower(trim(s.status)) = 'lost')
