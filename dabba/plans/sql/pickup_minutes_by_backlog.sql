-- Mean minutes from order to pickup by the number of orders already waiting, each order compared with the times of all.
WITH waits AS (
    SELECT placed, picked, date_diff('minute', placed, picked) AS minutes
    FROM (SELECT order_id, min(order_ts) AS placed FROM order_lines GROUP BY order_id)
    JOIN (SELECT order_id, min(pickup_ts) AS picked FROM deliveries GROUP BY order_id) USING (order_id)
    WHERE placed < picked),
counted AS (
    SELECT a.minutes, (SELECT count(*) FROM waits b WHERE b.placed < a.placed AND b.picked > a.placed) AS n_waiting
    FROM waits a)
SELECT n_waiting, count(*) AS n_orders, avg(minutes) AS avg_minutes FROM counted GROUP BY n_waiting
