WITH records AS (
    SELECT product_id, coalesce(quantity_on_hand, 0) - coalesce(reserved_qty, 0) AS free,
           row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS age
    FROM wms_inventory
),
stock AS (SELECT product_id, sum(free) AS available FROM records WHERE age = 1 GROUP BY ALL),
lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM shop_order_items),
sales AS (
    SELECT product_id, sum(coalesce(quantity, 0)) AS units_sold
    FROM lines
    WHERE order_id IN (
        SELECT id FROM shop_orders
        WHERE status = 'delivered' AND created_at >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY AND created_at < TIMESTAMP '2026-01-01'
    )
    GROUP BY ALL
)
SELECT p.id AS product_id, coalesce(available, 0)::BIGINT AS available, coalesce(units_sold, 0)::BIGINT AS units_sold,
       CASE WHEN units_sold > 0 THEN coalesce(available, 0) * 90 / units_sold::DOUBLE END AS days_of_cover
FROM shop_products p LEFT JOIN stock s ON s.product_id = p.id LEFT JOIN sales u ON u.product_id = p.id
