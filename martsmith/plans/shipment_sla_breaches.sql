SELECT s.id AS shipment_id, s.carrier_id, c.name AS carrier_name, c.service_level,
       datediff('microsecond', s.created_at, s.shipped_at) / 3600000000 AS hours_to_ship, l.hours AS max_dispatch_hours
FROM wms_shipments s
JOIN wms_carriers c ON c.id = s.carrier_id
JOIN (
    SELECT lower(trim(service_level)) AS level, min(max_dispatch_hours) AS hours FROM wms_service_levels GROUP BY 1
) l ON l.level = lower(trim(c.service_level))
WHERE s.shipped_at - s.created_at > to_hours(l.hours)
