-- Orders, active riders, mean minutes and distance per vehicle type.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT r.vehicle_type, count(*) AS orders, count(DISTINCT cur.delivery_partner_id) AS riders,
       avg(delivery_time_minutes) AS avg_delivery_minutes, avg(distance_km) AS avg_distance_km
FROM cur LEFT JOIN riders r ON cur.delivery_partner_id = r.rider_id
GROUP BY 1
