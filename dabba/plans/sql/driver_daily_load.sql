-- Picked-up deliveries, kilometres and mean parsed minutes per driver and pickup day.
WITH texts AS (
    SELECT driver_id, CAST(pickup_ts AS DATE) AS day,
           trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM deliveries WHERE pickup_ts IS NOT NULL AND driver_id IS NOT NULL),
parsed AS (
    SELECT driver_id, day,
           CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(24, 6)) END AS km,
           CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END AS mins
    FROM texts)
SELECT driver_id, day, count(*) AS n_deliveries, CAST(sum(km) AS DOUBLE) AS total_km, avg(mins) AS avg_duration_minutes
FROM parsed
GROUP BY driver_id, day
