-- Products with the most points overall, ties kept.
WITH spend AS (
    SELECT p.user_id, p.product_id, sum(pr.price) AS spend
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY p.user_id, p.product_id),
ledger AS (
    SELECT s.product_id, CASE WHEN r.spend_per_point <> 0 THEN s.spend // r.spend_per_point END AS points
    FROM spend s LEFT JOIN point_rules r ON s.product_id = r.product_id),
per_product AS (SELECT product_id, CAST(sum(points) AS BIGINT) AS points FROM ledger GROUP BY product_id)
SELECT product_id, points, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (ORDER BY points DESC NULLS LAST) AS rnk FROM per_product)
WHERE rnk = 1
