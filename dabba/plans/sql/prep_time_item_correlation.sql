-- Pearson correlation of unit count and preparation minutes, from exact integer moments.
WITH joined AS (
    SELECT l.order_id, l.item_id, date_diff('minute', l.order_ts, d.pickup_ts) AS lag
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL),
per_order AS (
    SELECT order_id, count(item_id) AS n_items,
           CASE WHEN count(item_id) > 0 THEN sum(lag) // count(item_id) END AS prep_minutes
    FROM joined GROUP BY order_id),
m AS (
    SELECT CAST(count(*) AS HUGEINT) AS n,
           CAST(count(*) AS HUGEINT) * sum(CAST(n_items AS HUGEINT) * n_items) - sum(CAST(n_items AS HUGEINT)) * sum(CAST(n_items AS HUGEINT)) AS sxx,
           CAST(count(*) AS HUGEINT) * sum(CAST(prep_minutes AS HUGEINT) * prep_minutes) - sum(CAST(prep_minutes AS HUGEINT)) * sum(CAST(prep_minutes AS HUGEINT)) AS syy,
           CAST(count(*) AS HUGEINT) * sum(CAST(n_items AS HUGEINT) * prep_minutes) - sum(CAST(n_items AS HUGEINT)) * sum(CAST(prep_minutes AS HUGEINT)) AS sxy
    FROM per_order WHERE prep_minutes IS NOT NULL)
SELECT CAST(n AS BIGINT) AS n_orders,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN CAST(sxy AS DOUBLE) / sqrt(CAST(sxx AS DOUBLE) * CAST(syy AS DOUBLE)) END AS correlation
FROM m
