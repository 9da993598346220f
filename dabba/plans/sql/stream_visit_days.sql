-- Final result of the streaming job once every row has arrived.
-- Distinct purchase dates per user.
SELECT user_id, count(DISTINCT sale_date) AS n_days FROM purchases GROUP BY user_id
