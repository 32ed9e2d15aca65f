-- Daily delivered distinct orders and amount over the whole orders table.
SELECT CAST(created_at AS DATE) AS order_date, COUNT(DISTINCT id) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS amount
FROM shop_orders WHERE status = 'delivered' GROUP BY 1
