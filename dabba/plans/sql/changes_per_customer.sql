-- Delivered units per customer with and without a change.
WITH delivered AS (
    SELECT * FROM order_lines
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE NOT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false))),
flags AS (
    SELECT customer_id,
           coalesce(rtrim(exclusions) NOT IN ('', '0'), false) AS has_exc,
           coalesce(lower(rtrim(extras)) NOT IN ('', '0', 'nan', 'null'), false) AS has_ext
    FROM delivered)
SELECT customer_id,
       CASE WHEN has_exc OR has_ext THEN 'change' ELSE 'no change' END AS change_status,
       count(*) AS n_items
FROM flags
GROUP BY 1, 2
