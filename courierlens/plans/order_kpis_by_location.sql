-- Orders, customers, mean minutes and revenue per customer area.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
u AS (SELECT DISTINCT user_id, location FROM app_users)
SELECT trim(u.location) AS location, count(*) AS orders,
       count(DISTINCT cur.user_id) AS customers,
       avg(delivery_time_minutes) AS avg_delivery_minutes,
       coalesce(sum(order_value), 0.0) AS revenue
FROM cur LEFT JOIN u ON cur.user_id = u.user_id
GROUP BY 1
