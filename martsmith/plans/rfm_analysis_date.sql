-- The day after the latest delivered order.
SELECT CAST(CAST(MAX(created_at) AS DATE) + INTERVAL 1 DAY AS DATE) AS analysis_date
FROM shop_orders WHERE status = 'delivered'
