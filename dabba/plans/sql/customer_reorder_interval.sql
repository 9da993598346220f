-- Median days between each customer's consecutive distinct order days.
WITH days AS (
    SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day
    FROM order_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
gaps AS (
    SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
SELECT customer_id, count(*) AS n_gaps, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY customer_id
