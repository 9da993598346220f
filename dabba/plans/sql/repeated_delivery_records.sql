-- Orders with several delivery rows, counting distinct versions.
WITH versions AS (
    SELECT order_id, driver_id, pickup_ts, distance, duration, cancellation, count(*) AS n
    FROM deliveries
    GROUP BY order_id, driver_id, pickup_ts, distance, duration, cancellation)
SELECT order_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM versions
GROUP BY order_id
HAVING sum(n) >= 2
