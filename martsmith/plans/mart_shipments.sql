-- Shipment fact: every shipment with its warehouse, carrier and stage times.
SELECT s.id AS shipment_id, s.order_id, s.warehouse_id, w.code AS warehouse_code, w.city AS warehouse_city,
       w.country_iso AS warehouse_country_iso, s.carrier_id, c.name AS carrier_name, c.service_level, s.status,
       lower(trim(s.status)) = 'delivered' AS is_delivered, s.weight_kg, s.total_cost, s.created_at,
       s.shipped_at, s.delivered_at,
       date_diff('microsecond', s.created_at, s.shipped_at) / 3600000000.0 AS hours_to_ship,
       date_diff('microsecond', s.shipped_at, s.delivered_at) / 3600000000.0 AS hours_in_transit
FROM wms_shipments s
LEFT JOIN wms_warehouses w ON w.id = s.warehouse_id
LEFT JOIN wms_carriers c ON c.id = s.carrier_id
