-- Points of every user at the end of each month with a purchase, recomputed from all purchases up to then.
WITH dated AS (
    SELECT user_id, product_id, date_trunc('month', sale_date) AS month
    FROM purchases WHERE user_id IS NOT NULL AND sale_date IS NOT NULL),
statements AS (SELECT DISTINCT user_id, month FROM dated),
spend AS (
    SELECT s.user_id, s.month, d.product_id, sum(p.price) AS spend
    FROM statements s JOIN dated d ON d.user_id = s.user_id AND d.month <= s.month LEFT JOIN products p USING (product_id)
    GROUP BY s.user_id, s.month, d.product_id),
closing AS (
    SELECT user_id, month, CAST(coalesce(sum(CASE WHEN spend_per_point <> 0 THEN CAST(spend AS BIGINT) // spend_per_point END), 0) AS BIGINT) AS points
    FROM spend LEFT JOIN point_rules USING (product_id)
    GROUP BY user_id, month),
chained AS (SELECT *, coalesce(lag(points) OVER (PARTITION BY user_id ORDER BY month), 0) AS opening FROM closing)
SELECT user_id, CAST(month AS DATE) AS month, opening AS opening_points, points - opening AS earned_points,
       points AS closing_points, CAST(points * 2.5 AS DOUBLE) AS closing_value
FROM chained
