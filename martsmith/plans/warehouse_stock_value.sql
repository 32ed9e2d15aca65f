-- Units on hand and list-price value per warehouse, from current stock records.
SELECT c.warehouse_id, CAST(SUM(c.quantity_on_hand) AS BIGINT) AS units,
       CAST(COALESCE(SUM(c.quantity_on_hand * p.price), 0) AS DECIMAL(28,2)) AS value,
       COUNT(*) FILTER (WHERE p.id IS NULL) AS unknown_products
FROM (SELECT * FROM wms_inventory QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1) c LEFT JOIN shop_products p ON p.id = c.product_id
GROUP BY c.warehouse_id
