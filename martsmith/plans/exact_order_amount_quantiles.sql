-- Exact nearest-rank median, 90th and 99th percentile of delivered order amounts per country code.
SELECT country_iso, COUNT(*) AS n,
       CAST(quantile_disc(total_amount, 0.5) AS DECIMAL(12,2)) AS p50,
       CAST(quantile_disc(total_amount, 0.9) AS DECIMAL(12,2)) AS p90,
       CAST(quantile_disc(total_amount, 0.99) AS DECIMAL(12,2)) AS p99
FROM shop_orders WHERE status = 'delivered' AND total_amount IS NOT NULL GROUP BY country_iso
