-- Member revenue by joining month and calendar months since joining.
SELECT CAST(date_trunc('month', m.member_since) AS DATE) AS cohort,
       CAST((year(p.sale_date) - year(m.member_since)) * 12 + month(p.sale_date) - month(m.member_since) AS INTEGER) AS months_since,
       count(DISTINCT p.user_id) AS n_buyers, count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS revenue
FROM purchases p
JOIN memberships m ON p.user_id = m.user_id AND p.sale_date >= m.member_since
JOIN products pr ON p.product_id = pr.product_id
GROUP BY 1, 2
