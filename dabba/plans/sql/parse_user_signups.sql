-- Month-first signup text parsed to a date, with a validity flag.
WITH texts AS (SELECT user_id, replace(signed_up_on, ' ', '') AS t FROM app_users),
parsed AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(t, '%m-%d-%Y') AS DATE) END AS d
    FROM texts)
SELECT user_id, d AS signed_up_on, d IS NOT NULL AS valid FROM parsed
