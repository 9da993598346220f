-- Ten best-selling products by units, ties kept.
WITH t AS (
    SELECT p.product_id, pr.product_name, count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS revenue
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    GROUP BY p.product_id, pr.product_name)
SELECT product_id, product_name, n_purchases, revenue, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (ORDER BY n_purchases DESC) AS rnk FROM t)
WHERE rnk <= 10
