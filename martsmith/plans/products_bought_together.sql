WITH held AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM shop_order_items i
    WHERE i.product_id IS NOT NULL AND EXISTS (FROM shop_orders o WHERE o.id = i.order_id AND o.status = 'delivered')
),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / any_value(x.n) AS share_a, count(*) / any_value(y.n) AS share_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a
JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id
JOIN sizes y ON y.product_id = b.product_id
GROUP BY 1, 2
HAVING count(*) >= 5
