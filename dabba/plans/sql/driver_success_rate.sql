-- Share of each driver's rows whose text does not mention cancelling.
SELECT driver_id,
       CASE WHEN count(driver_id) > 0
            THEN CAST(count_if(NOT coalesce(contains(lower(cancellation), 'cancel'), false)) AS DOUBLE) / count(driver_id)
       END AS success_rate
FROM deliveries
GROUP BY driver_id
