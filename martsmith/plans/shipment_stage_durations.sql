-- Hours from shipment creation to each stage.
SELECT id AS shipment_id, order_id, warehouse_id, carrier_id, status,
       date_diff('microsecond', created_at, picked_at) / 3600000000.0 AS hours_to_pick,
       date_diff('microsecond', created_at, packed_at) / 3600000000.0 AS hours_to_pack,
       date_diff('microsecond', created_at, shipped_at) / 3600000000.0 AS hours_to_ship,
       date_diff('microsecond', created_at, delivered_at) / 3600000000.0 AS hours_to_deliver
FROM wms_shipments
