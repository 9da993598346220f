-- Units and revenue per sale day, purchases of listed products only.
SELECT p.sale_date, count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS revenue
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
WHERE p.sale_date IS NOT NULL
GROUP BY p.sale_date
