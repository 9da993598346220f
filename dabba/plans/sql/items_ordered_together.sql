-- Pairs of items within one order, with confidence both ways and lift.
WITH contained AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE item_id IS NOT NULL),
item_orders AS (SELECT item_id, count(*) AS orders FROM contained GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_orders
    FROM contained a JOIN contained b ON a.order_id = b.order_id AND a.item_id < b.item_id
    GROUP BY a.item_id, b.item_id)
SELECT item_a, item_b, n_orders,
       n_orders / a.orders AS confidence_ab,
       n_orders / b.orders AS confidence_ba,
       n_orders / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM contained)) AS lift
FROM pairs JOIN item_orders a ON a.item_id = item_a JOIN item_orders b ON b.item_id = item_b
