-- Rank all purchases newest first; show the rank only for purchases made as a member.
WITH j AS (
    SELECT p.user_id, p.sale_date, p.product_id, m.member_since
    FROM purchases p LEFT JOIN memberships m ON p.user_id = m.user_id AND p.sale_date >= m.member_since),
r AS (
    SELECT *, rank() OVER (PARTITION BY user_id ORDER BY sale_date DESC NULLS LAST) AS rk FROM j)
SELECT user_id, sale_date, product_id, member_since,
       CASE WHEN member_since IS NULL THEN '0' ELSE CAST(rk AS VARCHAR) END AS rnk,
       CASE WHEN member_since IS NULL THEN 'NA' ELSE CAST(rk AS VARCHAR) END AS rank_label
FROM r
