-- Per picked-up order: joined units and truncated mean minute boundaries to pickup.
WITH joined AS (
    SELECT l.order_id, l.item_id, date_diff('minute', l.order_ts, d.pickup_ts) AS lag
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL)
SELECT order_id, count(item_id) AS n_items,
       CAST(CASE WHEN count(item_id) > 0 THEN sum(lag) // count(item_id) END AS BIGINT) AS prep_minutes
FROM joined
GROUP BY order_id
