-- Lines per hour-of-day bracket.
SELECT concat_ws('', CAST(hour(order_ts) AS VARCHAR), '-', CAST(hour(order_ts) + 1 AS VARCHAR)) AS hour_bracket,
       count(*) AS n_items
FROM order_lines
GROUP BY 1
