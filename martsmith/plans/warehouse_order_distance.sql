-- Distance from the dispatching warehouse to the order's point, per shipment and order row.
SELECT s.id AS shipment_id, s.order_id, s.warehouse_id,
       2 * 6371 * asin(CASE WHEN h > 1 THEN 1 ELSE h END) AS distance_km
FROM (
  SELECT s.*, sqrt(pow(sin(radians((w.lat - o.order_lat) / 2)), 2)
               + cos(radians(o.order_lat)) * cos(radians(w.lat))
               * pow(sin(radians((w.lon - o.order_lon) / 2)), 2)) AS h
  FROM wms_shipments s JOIN shop_orders o ON o.id = s.order_id JOIN wms_warehouses w ON w.id = s.warehouse_id
) s
