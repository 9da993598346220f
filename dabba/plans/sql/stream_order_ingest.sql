-- Once the whole input has been read, the output table holds exactly the order lines.
SELECT order_id, customer_id, item_id, exclusions, extras, order_ts FROM order_lines
