-- Km per minute per delivery row with a distance and at least one line.
WITH units AS (SELECT order_id, count(item_id) AS n_items FROM order_lines GROUP BY order_id),
texts AS (
    SELECT order_id, driver_id,
           trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM deliveries WHERE distance IS NOT NULL),
parsed AS (
    SELECT order_id, driver_id,
           CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(24, 6)) END AS km,
           CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END AS mins
    FROM texts)
SELECT p.order_id, p.driver_id,
       CASE WHEN p.mins <> 0 THEN CAST(p.km AS DOUBLE) / CAST(p.mins AS DOUBLE) END AS km_per_minute,
       u.n_items
FROM parsed p JOIN units u ON p.order_id = u.order_id
