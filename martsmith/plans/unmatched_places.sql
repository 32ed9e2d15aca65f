-- Orders per city id or country code that matches no place row.
SELECT 'city_id' AS kind, CAST(city_id AS VARCHAR) AS value, COUNT(*) AS orders
FROM shop_orders o WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_cities c WHERE c.id = o.city_id)
GROUP BY city_id
UNION ALL
SELECT 'country_iso', country_iso, COUNT(*)
FROM shop_orders o WHERE country_iso IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_countries c WHERE c.iso_code = o.country_iso)
GROUP BY country_iso
