-- Purchases on each user's first date, NULL date first.
SELECT user_id, sale_date, product_id, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC NULLS FIRST) AS rnk FROM purchases)
WHERE rnk = 1
