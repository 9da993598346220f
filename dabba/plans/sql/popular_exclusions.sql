-- Lines naming each ingredient as an exclusion and as an extra.
WITH lines AS (SELECT row_number() OVER () AS line_id, exclusions, extras FROM order_lines),
exc_pieces AS (
    SELECT line_id, trim(unnest(string_split(exclusions, ','))) AS piece FROM lines WHERE exclusions IS NOT NULL),
ext_pieces AS (
    SELECT line_id, trim(unnest(string_split(extras, ','))) AS piece FROM lines WHERE extras IS NOT NULL),
exc AS (
    SELECT DISTINCT line_id, TRY_CAST(piece AS BIGINT) AS id FROM exc_pieces
    WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) > 0),
ext AS (
    SELECT DISTINCT line_id, TRY_CAST(piece AS BIGINT) AS id FROM ext_pieces
    WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) > 0),
n_exc AS (SELECT id, count(*) AS n FROM exc GROUP BY id),
n_ext AS (SELECT id, count(*) AS n FROM ext GROUP BY id)
SELECT g.ingredient_id, g.ingredient_name,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_excluded, CAST(coalesce(b.n, 0) AS BIGINT) AS n_added
FROM ingredients g
LEFT JOIN n_exc a ON a.id = g.ingredient_id
LEFT JOIN n_ext b ON b.id = g.ingredient_id
