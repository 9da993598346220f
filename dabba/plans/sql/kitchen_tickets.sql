-- Kitchen instructions of every order line, with ingredient ids replaced by names.
WITH texts AS (
    SELECT exclusions AS text FROM order_lines UNION SELECT extras FROM order_lines),
notes AS (
    SELECT text, regexp_matches(text, '\p{L}') AND lower(trim(text)) NOT IN ('nan', 'null') AS is_note
    FROM texts WHERE text IS NOT NULL),
ids AS (
    SELECT DISTINCT text, TRY_CAST(piece AS BIGINT) AS ingredient_id
    FROM (SELECT text, trim(unnest(string_split(text, ','))) AS piece FROM notes WHERE NOT is_note)
    WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) > 0),
shown AS (
    SELECT text, trim(text) AS instruction FROM notes WHERE is_note
    UNION ALL
    SELECT text, string_agg(coalesce(trim(ingredient_name), CAST(ingredient_id AS VARCHAR)), ', ' ORDER BY ingredient_id)
    FROM ids LEFT JOIN ingredients USING (ingredient_id)
    GROUP BY text)
SELECT order_id, item_id, trim(item_name) AS item_name, a.instruction AS leave_out, b.instruction AS add_on
FROM order_lines
LEFT JOIN menu USING (item_id)
LEFT JOIN shown a ON a.text = exclusions
LEFT JOIN shown b ON b.text = extras
