-- Shipments, deliveries, cost, weight and mean transit hours per carrier id.
SELECT s.carrier_id, ANY_VALUE(c.name) AS carrier_name, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE lower(trim(s.status)) = 'delivered') AS delivered,
       CAST(SUM(s.total_cost) AS DECIMAL(22,2)) AS total_cost,
       CAST(SUM(s.weight_kg) AS DECIMAL(20,3)) AS total_weight_kg,
       AVG(date_diff('microsecond', s.shipped_at, s.delivered_at) / 3600000000.0)
         FILTER (WHERE lower(trim(s.status)) = 'delivered') AS mean_transit_hours
FROM wms_shipments s LEFT JOIN wms_carriers c ON c.id = s.carrier_id
GROUP BY s.carrier_id
