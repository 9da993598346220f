-- Least-squares line of minutes on kilometres from exact integer moments (distance in millimetres).
WITH texts AS (
    SELECT coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false) AS cancelled,
           trim(replace(lower(distance), 'km', '')) AS dist_t,
           trim(CASE WHEN contains(lower(duration), 'min')
                     THEN left(lower(duration), instr(lower(duration), 'm') - 1)
                     ELSE lower(duration) END) AS dur_t
    FROM deliveries),
parsed AS (
    SELECT CAST(CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(dist_t AS DECIMAL(24, 6)) END * 1000000 AS BIGINT) AS x,
           CASE WHEN regexp_full_match(dur_t, '[+-]?[0-9]+') THEN TRY_CAST(dur_t AS BIGINT) END AS y
    FROM texts WHERE NOT cancelled),
m AS (
    SELECT CAST(count(*) AS HUGEINT) AS n,
           CAST(count(*) AS HUGEINT) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)) AS sxx,
           CAST(count(*) AS HUGEINT) * sum(CAST(y AS HUGEINT) * y) - sum(CAST(y AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS syy,
           CAST(count(*) AS HUGEINT) * sum(CAST(x AS HUGEINT) * y) - sum(CAST(x AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS sxy,
           sum(CAST(x AS HUGEINT)) AS sum_x, sum(CAST(y AS HUGEINT)) AS sum_y
    FROM parsed WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (
    SELECT *, CAST(sxy AS DOUBLE) / CAST(sxx AS DOUBLE) AS b FROM m WHERE sxx > 0)
SELECT CAST(m.n AS BIGINT) AS n_rows,
       (CAST(f.sum_y AS DOUBLE) - f.b * CAST(f.sum_x AS DOUBLE)) / CAST(f.n AS DOUBLE) AS intercept,
       f.b * 1000000.0 AS slope,
       sqrt(greatest((CAST(f.syy AS DOUBLE) - CAST(f.sxy AS DOUBLE) * f.b) / (CAST(f.n AS DOUBLE) * CAST(f.n AS DOUBLE)), 0.0)) AS rmse
FROM m LEFT JOIN f ON true
