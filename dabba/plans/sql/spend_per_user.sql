-- Total list price per user.
SELECT p.user_id, CAST(sum(pr.price) AS BIGINT) AS total_spent
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
