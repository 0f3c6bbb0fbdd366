-- Orders, mean minutes and revenue per normalized traffic level.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CASE WHEN lower(trim(traffic_level)) IN ('low', 'moderate', 'high')
            THEN lower(trim(traffic_level)) ELSE 'unknown' END AS traffic_level,
       count(*) AS orders, avg(delivery_time_minutes) AS avg_delivery_minutes,
       coalesce(sum(order_value), 0.0) AS revenue
FROM cur GROUP BY 1
