-- Distinct non-NULL customers.
SELECT count(DISTINCT customer_id) AS n_customers FROM order_lines
