-- Share of each product's buyers with two distinct purchase dates of it at most 90 days apart.
WITH dated AS (
    SELECT DISTINCT user_id, product_id, sale_date FROM purchases
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL),
gaps AS (
    SELECT user_id, product_id,
           sale_date - lag(sale_date) OVER (PARTITION BY user_id, product_id ORDER BY sale_date) AS gap
    FROM dated),
buyers AS (SELECT user_id, product_id, bool_or(gap <= 90) AS rep FROM gaps GROUP BY user_id, product_id)
SELECT product_id, count(*) AS n_buyers, CAST(count_if(coalesce(rep, false)) AS BIGINT) AS n_repeat_buyers,
       CAST(count_if(coalesce(rep, false)) AS DOUBLE) / count(*) AS repeat_rate
FROM buyers
GROUP BY product_id
