-- Units ordered overall.
SELECT count(item_id) AS n_items FROM order_lines
