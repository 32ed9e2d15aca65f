WITH active AS (
    SELECT DISTINCT o.user_id, date_trunc('month', o.created_at)::DATE AS month
    FROM shop_orders o
    WHERE o.status = 'delivered' AND o.created_at IS NOT NULL AND o.user_id IN (SELECT id FROM shop_users)
),
joined AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, count(*) AS customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN joined USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
