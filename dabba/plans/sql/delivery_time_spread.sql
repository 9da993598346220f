-- Longest minus shortest parsed duration.
WITH parsed AS (
    SELECT trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS t
    FROM deliveries)
SELECT max(m) - min(m) AS spread_minutes
FROM (SELECT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS m FROM parsed)
