-- Order lines with "nothing" spellings folded to NULL and change, hour and weekday columns.
WITH cleaned AS (
    SELECT order_id, customer_id, item_id, order_ts,
           CASE WHEN rtrim(exclusions) NOT IN ('', '0') THEN exclusions END AS exclusions,
           CASE WHEN lower(rtrim(extras)) NOT IN ('', '0', 'nan', 'null') THEN extras END AS extras
    FROM order_lines)
SELECT order_id, customer_id, item_id, order_ts, exclusions, extras,
       exclusions IS NOT NULL AS has_exclusions,
       extras IS NOT NULL AS has_extras,
       CASE WHEN exclusions IS NOT NULL OR extras IS NOT NULL THEN 'change' ELSE 'no change' END AS change_status,
       exclusions IS NOT NULL AND extras IS NOT NULL AS has_both,
       concat_ws('', CAST(hour(order_ts) AS VARCHAR), '-', CAST(hour(order_ts) + 1 AS VARCHAR)) AS hour_bracket,
       dayname(order_ts) AS weekday
FROM cleaned
