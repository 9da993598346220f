-- Recipe lists expanded to one line per (item, ingredient) with names.
WITH pieces AS (
    SELECT item_id, trim(unnest(string_split(ingredient_ids, ','))) AS piece
    FROM recipes WHERE ingredient_ids IS NOT NULL),
ids AS (
    SELECT DISTINCT item_id, TRY_CAST(piece AS BIGINT) AS ingredient_id
    FROM pieces
    WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL)
SELECT i.item_id, i.ingredient_id, m.item_name, g.ingredient_name
FROM ids i
LEFT JOIN menu m ON m.item_id = i.item_id
LEFT JOIN ingredients g ON g.ingredient_id = i.ingredient_id
