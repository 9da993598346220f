-- Delivered units with both an exclusion and an extra, against all others.
WITH delivered AS (
    SELECT * FROM order_lines
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))),
flags AS (
    SELECT coalesce(rtrim(exclusions) NOT IN ('', '0'), false) AS has_exc,
           coalesce(lower(rtrim(extras)) NOT IN ('', '0', 'nan', 'null'), false) AS has_ext
    FROM delivered)
SELECT has_exc AND has_ext AS has_both, count(*) AS n_items
FROM flags
GROUP BY 1
