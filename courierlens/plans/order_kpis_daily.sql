-- Order KPIs per UTC placing date.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS order_date, count(*) AS orders,
       count(delivery_time_minutes) AS delivered,
       avg(delivery_time_minutes) AS avg_delivery_minutes,
       coalesce(sum(order_value), 0.0) AS revenue
FROM cur GROUP BY 1
