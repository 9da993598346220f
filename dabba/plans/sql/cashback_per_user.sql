-- Points per user from the (user, product) ledger and their cash value at 2.5 per point.
WITH spend AS (
    SELECT p.user_id, p.product_id, sum(pr.price) AS spend
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY p.user_id, p.product_id),
ledger AS (
    SELECT s.user_id, CASE WHEN r.spend_per_point <> 0 THEN s.spend // r.spend_per_point END AS points
    FROM spend s LEFT JOIN point_rules r ON s.product_id = r.product_id)
SELECT user_id, CAST(sum(points) AS BIGINT) AS points, CAST(sum(points) AS DOUBLE) * 2.5 AS cashback
FROM ledger
GROUP BY user_id
