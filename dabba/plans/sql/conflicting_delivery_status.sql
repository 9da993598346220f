-- Orders with both cancelled and not-cancelled delivery rows.
WITH flags AS (
    SELECT order_id, coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false) AS c
    FROM deliveries)
SELECT order_id, CAST(count_if(c) AS BIGINT) AS n_cancelled, CAST(count_if(NOT c) AS BIGINT) AS n_not_cancelled
FROM flags
GROUP BY order_id
HAVING count_if(c) > 0 AND count_if(NOT c) > 0
