-- Share of delivered, located order lines within 500 km of each active located warehouse.
WITH lines AS (
  SELECT o.order_lat, o.order_lon
  FROM shop_orders o JOIN shop_order_items oi ON oi.order_id = o.id
  WHERE o.status = 'delivered' AND o.order_lat IS NOT NULL AND o.order_lon IS NOT NULL
), w AS (SELECT id, lat, lon FROM wms_warehouses WHERE is_active AND lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT w.id, 2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians((l.order_lat - w.lat) / 2)), 2)
           + cos(radians(w.lat)) * cos(radians(l.order_lat)) * pow(sin(radians((l.order_lon - w.lon) / 2)), 2)))) AS km
  FROM w CROSS JOIN lines l
)
SELECT id AS warehouse_id, CAST(COUNT(*) FILTER (WHERE km <= 500) AS BIGINT) AS lines_within,
       CAST(COUNT(*) AS BIGINT) AS delivered_lines,
       COUNT(*) FILTER (WHERE km <= 500) / COUNT(*) AS coverage_share
FROM d GROUP BY id
