-- Current orders with rider speed and customer loyalty.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
u AS (SELECT DISTINCT user_id, loyalty_score FROM app_users)
SELECT cur.order_id, cur.user_id, cur.delivery_partner_id, cur.distance_km, cur.traffic_level,
       r.avg_speed_kmph, u.loyalty_score, cur.order_value, cur.delivery_time_minutes
FROM cur LEFT JOIN riders r ON cur.delivery_partner_id = r.rider_id
LEFT JOIN u ON cur.user_id = u.user_id
