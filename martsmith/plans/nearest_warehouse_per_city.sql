-- Nearest active located warehouse of every located city, ties to the smaller id.
WITH w AS (SELECT id, lat, lon FROM wms_warehouses WHERE is_active AND lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT id, lat, lon FROM shop_cities WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT c.id AS city_id, w.id AS warehouse_id,
         2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians((c.lat - w.lat) / 2)), 2)
           + cos(radians(w.lat)) * cos(radians(c.lat)) * pow(sin(radians((c.lon - w.lon) / 2)), 2)))) AS distance_km
  FROM c CROSS JOIN w
)
SELECT c.id AS city_id, b.warehouse_id, b.distance_km
FROM c LEFT JOIN (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance_km, warehouse_id) = 1
) b ON b.city_id = c.id
