-- Current orders missing an ETA training input, by input.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
u AS (SELECT DISTINCT user_id, loyalty_score FROM app_users),
f AS (SELECT cur.*, r.avg_speed_kmph, u.loyalty_score
      FROM cur LEFT JOIN riders r ON cur.delivery_partner_id = r.rider_id
      LEFT JOIN u ON cur.user_id = u.user_id)
SELECT count(*) AS orders,
       count(*) FILTER (WHERE avg_speed_kmph IS NULL) AS no_rider_speed,
       count(*) FILTER (WHERE loyalty_score IS NULL) AS no_loyalty,
       count(*) FILTER (WHERE distance_km IS NULL) AS no_distance,
       count(*) FILTER (WHERE order_value IS NULL) AS no_value,
       count(*) FILTER (WHERE delivery_time_minutes IS NULL) AS no_label,
       count(*) FILTER (WHERE avg_speed_kmph IS NULL OR loyalty_score IS NULL OR distance_km IS NULL
                        OR order_value IS NULL OR delivery_time_minutes IS NULL) AS excluded
FROM f
