-- Count and value of purchases up to and including the joining date.
SELECT p.user_id, count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS total_spent
FROM purchases p
JOIN memberships m ON p.user_id = m.user_id AND p.sale_date <= m.member_since
JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
