-- Per customer: orders, mean value, mean minutes.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT user_id, count(*) AS order_count, avg(order_value) AS avg_order_value,
       avg(delivery_time_minutes) AS avg_delivery_time
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
