-- Returns, refunds and return rate per dispatching warehouse.
WITH r AS (SELECT shipment_id, COUNT(*) AS n, SUM(refund_amount) AS refund FROM wms_returns GROUP BY shipment_id),
g AS (
  SELECT s.warehouse_id,
         COUNT(*) FILTER (WHERE lower(trim(s.status)) IN ('delivered', 'returned')) AS delivered,
         CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS returns,
         CAST(COALESCE(SUM(r.refund), 0) AS DECIMAL(22,2)) AS refund_amount
  FROM wms_shipments s LEFT JOIN r ON r.shipment_id = s.id GROUP BY s.warehouse_id
)
SELECT *, CASE WHEN delivered > 0 THEN returns / delivered END AS return_rate FROM g
