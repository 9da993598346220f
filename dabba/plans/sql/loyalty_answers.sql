-- Row count of every loyalty answer.
SELECT 'spend_per_user' AS analysis, count(*) AS n_rows FROM (
SELECT p.user_id, CAST(sum(pr.price) AS BIGINT) AS total_spent
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
)
UNION ALL
SELECT 'visit_days' AS analysis, count(*) AS n_rows FROM (
SELECT user_id, count(DISTINCT sale_date) AS n_days FROM purchases GROUP BY user_id
)
UNION ALL
SELECT 'first_purchases' AS analysis, count(*) AS n_rows FROM (
SELECT user_id, sale_date, product_id, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC NULLS FIRST) AS rnk FROM purchases)
WHERE rnk = 1
)
UNION ALL
SELECT 'best_seller_by_user' AS analysis, count(*) AS n_rows FROM (
WITH best AS (
    SELECT product_id FROM purchases WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id ASC LIMIT 1)
SELECT user_id, count(product_id) AS n_purchases
FROM purchases
WHERE product_id = (SELECT product_id FROM best)
GROUP BY user_id
)
UNION ALL
SELECT 'favourite_products' AS analysis, count(*) AS n_rows FROM (
WITH c AS (SELECT user_id, product_id, count(product_id) AS n_purchases FROM purchases GROUP BY user_id, product_id)
SELECT user_id, product_id, n_purchases, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY n_purchases DESC) AS rnk FROM c)
WHERE rnk = 1
)
UNION ALL
SELECT 'first_purchase_as_member' AS analysis, count(*) AS n_rows FROM (
WITH j AS (
    SELECT p.user_id, p.sale_date, p.product_id, m.member_since
    FROM purchases p JOIN memberships m ON p.user_id = m.user_id AND p.sale_date >= m.member_since)
SELECT user_id, sale_date, product_id, member_since, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC) AS rnk FROM j)
WHERE rnk = 1
)
UNION ALL
SELECT 'last_purchase_before_membership' AS analysis, count(*) AS n_rows FROM (
WITH j AS (
    SELECT p.user_id, p.sale_date, p.product_id, m.member_since
    FROM purchases p JOIN memberships m ON p.user_id = m.user_id AND p.sale_date <= m.member_since)
SELECT user_id, sale_date, product_id, member_since, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY sale_date DESC) AS rnk FROM j)
WHERE rnk = 1
)
UNION ALL
SELECT 'spend_before_membership' AS analysis, count(*) AS n_rows FROM (
SELECT p.user_id, count(*) AS n_purchases, CAST(sum(pr.price) AS BIGINT) AS total_spent
FROM purchases p
JOIN memberships m ON p.user_id = m.user_id AND p.sale_date <= m.member_since
JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
)
UNION ALL
SELECT 'cashback_per_user' AS analysis, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'top_points_products' AS analysis, count(*) AS n_rows FROM (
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
)
UNION ALL
SELECT 'first_year_points' AS analysis, count(*) AS n_rows FROM (
SELECT p.user_id, p.sale_date, p.product_id, m.member_since, CAST(pr.price AS DOUBLE) * 0.5 AS points
FROM purchases p
JOIN memberships m ON p.user_id = m.user_id
     AND p.sale_date >= m.member_since
     AND p.sale_date <= CAST(m.member_since + INTERVAL 1 YEAR AS DATE)
JOIN products pr ON p.product_id = pr.product_id
)
UNION ALL
SELECT 'rank_transactions' AS analysis, count(*) AS n_rows FROM (
SELECT user_id, sale_date, product_id,
       CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC NULLS FIRST) AS BIGINT) AS rnk
FROM purchases
)
UNION ALL
SELECT 'rank_member_transactions' AS analysis, count(*) AS n_rows FROM (
WITH j AS (
    SELECT p.user_id, p.sale_date, p.product_id, m.member_since
    FROM purchases p LEFT JOIN memberships m ON p.user_id = m.user_id AND p.sale_date >= m.member_since),
r AS (
    SELECT *, rank() OVER (PARTITION BY user_id ORDER BY sale_date DESC NULLS LAST) AS rk FROM j)
SELECT user_id, sale_date, product_id, member_since,
       CASE WHEN member_since IS NULL THEN '0' ELSE CAST(rk AS VARCHAR) END AS rnk,
       CASE WHEN member_since IS NULL THEN 'NA' ELSE CAST(rk AS VARCHAR) END AS rank_label
FROM r
)
