-- Purchases on the first date on or after joining.
WITH j AS (
    SELECT p.user_id, p.sale_date, p.product_id, m.member_since
    FROM purchases p JOIN memberships m ON p.user_id = m.user_id AND p.sale_date >= m.member_since)
SELECT user_id, sale_date, product_id, member_since, CAST(rnk AS BIGINT) AS rnk
FROM (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY sale_date ASC) AS rnk FROM j)
WHERE rnk = 1
