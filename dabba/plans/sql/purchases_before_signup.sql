-- Purchases dated before the buyer's valid signup date.
WITH texts AS (SELECT user_id, replace(signed_up_on, ' ', '') AS t FROM app_users),
users AS (
    SELECT user_id, CAST(try_strptime(t, '%m-%d-%Y') AS DATE) AS signed_up_on
    FROM texts WHERE regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}'))
SELECT p.user_id, p.sale_date, p.product_id, u.signed_up_on
FROM purchases p JOIN users u ON p.user_id = u.user_id
WHERE p.sale_date IS NOT NULL AND u.signed_up_on > p.sale_date
