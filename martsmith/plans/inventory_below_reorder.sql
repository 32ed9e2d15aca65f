-- Current stock records whose available quantity is below the reorder threshold.
SELECT warehouse_id, product_id, id AS inventory_id,
       CAST(quantity_on_hand - COALESCE(reserved_qty, 0) AS INTEGER) AS available, reorder_threshold,
       CAST(reorder_threshold - (quantity_on_hand - COALESCE(reserved_qty, 0)) AS INTEGER) AS shortfall
FROM (SELECT * FROM wms_inventory QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1) c
WHERE reorder_threshold IS NOT NULL AND quantity_on_hand IS NOT NULL
  AND quantity_on_hand - COALESCE(reserved_qty, 0) < reorder_threshold
