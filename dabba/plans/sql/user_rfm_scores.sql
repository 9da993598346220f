-- Recency, frequency and spend of every buyer, each scored from 1 to 5 by the share of strictly worse buyers.
WITH dated AS (SELECT * FROM purchases WHERE user_id IS NOT NULL AND sale_date IS NOT NULL),
totals AS (
    SELECT user_id, CAST((SELECT max(sale_date) FROM dated) - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sale_date) AS n_days, CAST(coalesce(sum(price), 0) AS BIGINT) AS spend
    FROM dated LEFT JOIN products USING (product_id)
    GROUP BY user_id)
SELECT user_id, recency_days, n_days, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM totals
