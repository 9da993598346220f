-- Units of each ingredient used per order date in delivered items, after exclusions and extras.
WITH made AS (
    SELECT row_number() OVER () AS line, CAST(order_ts AS DATE) AS order_date, ingredient_ids, exclusions, extras
    FROM order_lines LEFT JOIN recipes USING (item_id)
    WHERE order_id IN (
        SELECT order_id FROM deliveries
        WHERE coalesce(lower(rtrim(cancellation)), '') NOT IN ('cancellation', 'customer cancellation'))),
pieces AS (
    SELECT line, order_date, 'recipe' AS list, trim(unnest(string_split(ingredient_ids, ','))) AS piece FROM made
    UNION
    SELECT line, order_date, 'without', trim(unnest(string_split(exclusions, ','))) FROM made
    UNION
    SELECT line, order_date, 'extra', trim(unnest(string_split(extras, ','))) FROM made),
ids AS (
    SELECT DISTINCT line, order_date, list, TRY_CAST(piece AS BIGINT) AS ingredient_id
    FROM pieces WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) > 0),
used AS (
    SELECT order_date, ingredient_id FROM ids WHERE list = 'extra'
    UNION ALL
    SELECT order_date, ingredient_id FROM ids i
    WHERE list = 'recipe' AND NOT EXISTS (
        SELECT 1 FROM ids w WHERE w.list = 'without' AND w.line = i.line AND w.ingredient_id = i.ingredient_id))
SELECT order_date, ingredient_id, ingredient_name, count(*) AS n_units
FROM used JOIN ingredients USING (ingredient_id)
GROUP BY order_date, ingredient_id, ingredient_name
