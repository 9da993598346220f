-- Per member: purchases and spend strictly before joining and from the joining date on.
WITH members AS (SELECT user_id, member_since FROM memberships WHERE member_since IS NOT NULL),
rows AS (
    SELECT p.user_id, p.sale_date, pr.price
    FROM purchases p JOIN products pr ON p.product_id = pr.product_id
    WHERE p.sale_date IS NOT NULL),
agg AS (
    SELECT m.user_id,
           count_if(r.sale_date < m.member_since) AS n_before,
           sum(CASE WHEN r.sale_date < m.member_since THEN r.price END) AS spend_before,
           count_if(r.sale_date >= m.member_since) AS n_after,
           sum(CASE WHEN r.sale_date >= m.member_since THEN r.price END) AS spend_after
    FROM members m JOIN rows r ON m.user_id = r.user_id
    GROUP BY m.user_id)
SELECT m.user_id, m.member_since,
       CAST(coalesce(a.n_before, 0) AS BIGINT) AS n_before, CAST(coalesce(a.spend_before, 0) AS BIGINT) AS spend_before,
       CAST(coalesce(a.n_after, 0) AS BIGINT) AS n_after, CAST(coalesce(a.spend_after, 0) AS BIGINT) AS spend_after
FROM members m LEFT JOIN agg a ON m.user_id = a.user_id
