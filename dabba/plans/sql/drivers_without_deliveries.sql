-- Registered drivers who appear in no delivery row.
SELECT driver_id, registered_on FROM drivers
WHERE driver_id NOT IN (SELECT driver_id FROM deliveries WHERE driver_id IS NOT NULL)
