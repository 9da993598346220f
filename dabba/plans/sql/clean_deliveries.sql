-- Every delivery row with typed distance, duration and cancellation flags.
WITH texts AS (
    SELECT *, trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM deliveries)
SELECT order_id, driver_id, pickup_ts,
       CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(12, 2)) END AS distance_km,
       CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END AS duration_minutes,
       coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false) AS is_cancelled,
       coalesce(contains(lower(cancellation), 'cancel'), false) AS mentions_cancel
FROM texts
