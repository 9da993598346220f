-- Mean list price per user.
SELECT p.user_id, avg(pr.price) AS avg_price
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
