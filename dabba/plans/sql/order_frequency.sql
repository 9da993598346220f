-- Purchases, distinct days and mean gap between purchase days per user.
SELECT user_id, count(*) AS n_purchases, count(DISTINCT sale_date) AS n_days,
       CASE WHEN count(DISTINCT sale_date) >= 2
            THEN CAST(date_diff('day', min(sale_date), max(sale_date)) AS DOUBLE) / (count(DISTINCT sale_date) - 1)
       END AS avg_gap_days
FROM purchases
GROUP BY user_id
