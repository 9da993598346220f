-- Every raw distance and duration spelling, its count and whether it parses.
WITH pairs AS (
    SELECT 'distance' AS column_name, distance AS raw_value FROM deliveries
    UNION ALL
    SELECT 'duration' AS column_name, duration AS raw_value FROM deliveries),
counts AS (SELECT column_name, raw_value, count(*) AS n_rows FROM pairs GROUP BY column_name, raw_value),
texts AS (
    SELECT *, trim(replace(lower(raw_value), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(raw_value), 'min')
                     THEN left(lower(raw_value), instr(lower(raw_value), 'm') - 1)
                     ELSE lower(raw_value) END) AS dur_t
    FROM counts)
SELECT column_name, raw_value, n_rows,
       CASE WHEN raw_value IS NULL THEN NULL
            WHEN column_name = 'distance'
            THEN coalesce(regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(dist_t AS DECIMAL(24, 6)) IS NOT NULL, false)
            ELSE coalesce(regexp_full_match(dur_t, '[+-]?[0-9]+') AND TRY_CAST(dur_t AS BIGINT) IS NOT NULL, false)
       END AS parses
FROM texts
