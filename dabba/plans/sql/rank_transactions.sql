-- Dense rank of every purchase within its user by date, NULL date first.
SELECT user_id, sale_date, product_id,
       CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC NULLS FIRST) AS BIGINT) AS rnk
FROM purchases
