-- Days from a valid month-first signup date to the first dated purchase.
WITH texts AS (SELECT user_id, replace(signed_up_on, ' ', '') AS t FROM app_users),
users AS (
    SELECT user_id, CAST(try_strptime(t, '%m-%d-%Y') AS DATE) AS signed_up_on
    FROM texts WHERE regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}')),
firsts AS (SELECT user_id, min(sale_date) AS first_purchase FROM purchases WHERE sale_date IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.signed_up_on, f.first_purchase, CAST(f.first_purchase - u.signed_up_on AS INTEGER) AS days_to_first
FROM users u JOIN firsts f ON u.user_id = f.user_id
WHERE u.signed_up_on IS NOT NULL
