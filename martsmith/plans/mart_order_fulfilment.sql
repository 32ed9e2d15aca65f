SELECT o.id AS order_id, o.user_id, o.status, o.total_amount, o.created_at,
       coalesce(s.shipments, 0) AS shipments, s.first_shipped_at, s.completed_at,
       datediff('microsecond', o.created_at, s.completed_at) / 3600000000 AS hours_to_complete,
       coalesce(s.cost, 0)::DECIMAL(22, 2) AS shipping_cost,
       coalesce(r.refund, 0)::DECIMAL(22, 2) AS refund_amount,
       (o.total_amount - coalesce(s.cost, 0) - coalesce(r.refund, 0))::DECIMAL(24, 2) AS net_amount
FROM shop_orders o
LEFT JOIN (
    SELECT order_id, count(*) AS shipments, min(shipped_at) AS first_shipped_at, sum(total_cost) AS cost,
           CASE WHEN bool_and(delivered_at IS NOT NULL) THEN max(delivered_at) END AS completed_at
    FROM wms_shipments GROUP BY order_id
) s ON s.order_id = o.id
LEFT JOIN (
    SELECT s.order_id, sum(r.refund_amount) AS refund
    FROM wms_returns r JOIN wms_shipments s ON s.id = r.shipment_id
    WHERE lower(trim(r.status)) = 'refunded' GROUP BY s.order_id
) r ON r.order_id = o.id
