-- Order lines whose order or product is missing.
SELECT * FROM (
  SELECT oi.id AS order_item_id, oi.order_id, oi.product_id,
         NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = oi.order_id) AS missing_order,
         NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = oi.product_id) AS missing_product
  FROM shop_order_items oi
) WHERE missing_order OR missing_product
