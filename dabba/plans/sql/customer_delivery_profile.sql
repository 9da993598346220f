-- One line per customer: orders, units, delivered units, share of changed delivered units, mean distance.
WITH delivered AS (
    SELECT DISTINCT order_id FROM deliveries
    WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false)),
flags AS (
    SELECT l.customer_id, l.order_id, l.item_id, d.order_id IS NOT NULL AS dlv,
           coalesce(rtrim(l.exclusions) NOT IN ('', '0'), false)
           OR coalesce(lower(rtrim(l.extras)) NOT IN ('', '0', 'nan', 'null'), false) AS chg
    FROM order_lines l LEFT JOIN delivered d ON l.order_id = d.order_id
    WHERE l.customer_id IS NOT NULL),
per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(item_id) AS n_items,
           count_if(dlv) AS n_delivered, count_if(dlv AND chg) AS n_changed
    FROM flags GROUP BY customer_id),
joined AS (
    SELECT l.order_id, l.customer_id, d.driver_id,
           date_diff('minute', l.order_ts, d.pickup_ts) AS lag,
           CASE WHEN regexp_full_match(trim(replace(lower(d.distance), 'km', '')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(replace(lower(d.distance), 'km', '')) AS DECIMAL(24, 6)) END AS distance_km
    FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
    WHERE d.pickup_ts IS NOT NULL),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY lag ASC NULLS FIRST, customer_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
                     distance_km ASC NULLS FIRST) AS rn
        FROM joined)
    WHERE rn = 1),
km AS (SELECT customer_id, CAST(sum(distance_km) AS DOUBLE) / count(*) AS avg_km FROM kept GROUP BY customer_id)
SELECT p.customer_id, p.n_orders, p.n_items, CAST(p.n_delivered AS BIGINT) AS n_delivered,
       CASE WHEN p.n_delivered > 0 THEN CAST(p.n_changed AS DOUBLE) / p.n_delivered END AS change_share,
       km.avg_km
FROM per_customer p LEFT JOIN km ON p.customer_id = km.customer_id
