-- Members' change in yearly spend around their joining month, against that of non-members over the same months.
WITH dated AS (
    SELECT user_id, date_trunc('month', sale_date) AS month, coalesce(price, 0) AS price
    FROM purchases LEFT JOIN products USING (product_id)
    WHERE user_id IS NOT NULL AND sale_date IS NOT NULL),
joined AS (
    SELECT DISTINCT date_trunc('month', member_since) AS joined_month FROM memberships
    WHERE date_trunc('month', member_since) + INTERVAL 12 MONTH <= (SELECT max(month) FROM dated)),
changes AS (
    SELECT joined_month, user_id,
           sum(CASE WHEN month > joined_month AND month <= joined_month + INTERVAL 12 MONTH THEN price
                    WHEN month < joined_month AND month >= joined_month - INTERVAL 12 MONTH THEN -price ELSE 0 END) AS change
    FROM joined CROSS JOIN dated
    GROUP BY joined_month, user_id
    HAVING min(month) < joined_month - INTERVAL 12 MONTH),
marked AS (
    SELECT c.joined_month, change, m.user_id IS NULL AS other,
           m.user_id IS NOT NULL AND date_trunc('month', m.member_since) IS NOT DISTINCT FROM c.joined_month AS member
    FROM changes c LEFT JOIN memberships m USING (user_id))
SELECT CAST(joined_month AS DATE) AS joined_month, count(*) FILTER (WHERE member) AS n_members, count(*) FILTER (WHERE other) AS n_others,
       sum(change) FILTER (WHERE member) / count(*) FILTER (WHERE member) AS member_change,
       sum(change) FILTER (WHERE other) / count(*) FILTER (WHERE other) AS other_change,
       sum(change) FILTER (WHERE member) / count(*) FILTER (WHERE member) - sum(change) FILTER (WHERE other) / count(*) FILTER (WHERE other) AS uplift
FROM marked
GROUP BY joined_month
HAVING n_members > 0 AND n_others > 0
