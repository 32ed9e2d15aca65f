-- Distance from each located order to its located city.
SELECT o.id AS order_id, o.city_id,
       2 * 6371 * asin(CASE WHEN h > 1 THEN 1 ELSE h END) AS distance_km
FROM (
  SELECT o.*, sqrt(pow(sin(radians((o.order_lat - c.lat) / 2)), 2)
               + cos(radians(c.lat)) * cos(radians(o.order_lat))
               * pow(sin(radians((o.order_lon - c.lon) / 2)), 2)) AS h
  FROM shop_orders o JOIN shop_cities c ON c.id = o.city_id
  WHERE o.order_lat IS NOT NULL AND o.order_lon IS NOT NULL AND c.lat IS NOT NULL AND c.lon IS NOT NULL
) o
