-- Each user's most bought products, ties kept.
WITH c AS (SELECT user_id, product_id, count(product_id) AS n_purchases FROM purchases GROUP BY user_id, product_id)
SELECT user_id, product_id, n_purchases, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY n_purchases DESC) AS rnk FROM c)
WHERE rnk = 1
