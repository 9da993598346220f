-- Bought product ids missing from the product list.
SELECT product_id, count(*) AS n_purchases, count(DISTINCT user_id) AS n_users
FROM purchases
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
