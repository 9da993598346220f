-- Spend per (user, product), then points as spend divided by the product's rule, truncated.
WITH spend AS (
    SELECT p.user_id, p.product_id, sum(pr.price) AS spend
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY p.user_id, p.product_id)
SELECT s.user_id, s.product_id, CAST(s.spend AS BIGINT) AS spend, r.spend_per_point,
       CAST(CASE WHEN r.spend_per_point <> 0 THEN s.spend // r.spend_per_point END AS BIGINT) AS points
FROM spend s LEFT JOIN point_rules r ON s.product_id = r.product_id
