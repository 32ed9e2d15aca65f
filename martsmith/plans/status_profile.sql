-- Rows, distinct ids and amount per stored status value.
SELECT status, COUNT(*) AS rows, COUNT(DISTINCT id) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS amount, (status = 'delivered') AS counts_as_delivered
FROM shop_orders GROUP BY status
