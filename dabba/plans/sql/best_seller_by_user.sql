-- Purchases per user of the single most bought product (smallest id on ties).
WITH best AS (
    SELECT product_id FROM purchases WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id ASC LIMIT 1)
SELECT user_id, count(product_id) AS n_purchases
FROM purchases
WHERE product_id = (SELECT product_id FROM best)
GROUP BY user_id
