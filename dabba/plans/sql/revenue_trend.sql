-- Units and revenue per calendar month of sale.
SELECT CAST(year(p.sale_date) AS INTEGER) AS year, CAST(month(p.sale_date) AS INTEGER) AS month,
       count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS revenue
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY 1, 2
