-- Half a point per currency unit on each purchase in the first membership year.
SELECT p.user_id, p.sale_date, p.product_id, m.member_since, CAST(pr.price AS DOUBLE) * 0.5 AS points
FROM purchases p
JOIN memberships m ON p.user_id = m.user_id
     AND p.sale_date >= m.member_since
     AND p.sale_date <= CAST(m.member_since + INTERVAL 1 YEAR AS DATE)
JOIN products pr ON p.product_id = pr.product_id
