-- Most deliveries under way at once per driver: each start is compared with all of the driver's deliveries.
WITH texts AS (
    SELECT DISTINCT *, trim(CASE WHEN contains(lower(duration), 'min')
                                 THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                                 ELSE lower(duration) END) AS dur_t
    FROM deliveries WHERE driver_id IS NOT NULL AND pickup_ts IS NOT NULL),
trips AS (
    SELECT row_number() OVER () AS trip, driver_id, pickup_ts AS started,
           pickup_ts + to_minutes(CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END) AS ended
    FROM texts
    WHERE CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END >= 1),
open_at AS (
    SELECT a.trip, a.driver_id, a.started, count(*) AS n
    FROM trips a JOIN trips b ON a.driver_id = b.driver_id AND b.started <= a.started AND a.started < b.ended
    GROUP BY a.trip, a.driver_id, a.started)
SELECT driver_id, count(*) AS n_deliveries, max(n) AS peak, min(started) FILTER (WHERE n = most) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY driver_id) AS most FROM open_at)
GROUP BY driver_id
