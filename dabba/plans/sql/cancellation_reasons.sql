-- Cancellation texts grouped into reason families.
WITH tagged AS (
    SELECT order_id,
           CASE WHEN NOT coalesce(contains(lower(cancellation), 'cancel'), false) THEN NULL
                WHEN contains(lower(cancellation), 'customer') THEN 'customer'
                WHEN contains(lower(cancellation), 'shop') OR contains(lower(cancellation), 'restaurant') THEN 'shop'
                WHEN contains(lower(cancellation), 'rider') OR contains(lower(cancellation), 'driver') THEN 'rider'
                ELSE 'other' END AS family
    FROM deliveries)
SELECT family, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM tagged
WHERE family IS NOT NULL
GROUP BY family
