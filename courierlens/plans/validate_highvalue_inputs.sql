-- First failed high-value input check of each user.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
s AS (SELECT user_id, count(*) AS order_count, avg(order_value) AS avg_order_value,
             avg(delivery_time_minutes) AS avg_delivery_time
      FROM cur WHERE user_id IS NOT NULL GROUP BY user_id),
uf AS (
  SELECT u.user_id,
         coalesce(CAST(u.age AS DOUBLE), 0.0) AS age,
         coalesce(u.avg_monthly_spend, 0.0) AS avg_monthly_spend,
         coalesce(CAST(u.loyalty_score AS DOUBLE), 0.0) AS loyalty_score,
         coalesce(CAST(s.order_count AS DOUBLE), 0.0) AS order_count,
         coalesce(s.avg_order_value, 0.0) AS avg_order_value,
         coalesce(s.avg_delivery_time, 0.0) AS avg_delivery_time,
         u.high_value_flag
  FROM (SELECT DISTINCT user_id, age, avg_monthly_spend, loyalty_score, high_value_flag
        FROM app_users) u
  LEFT JOIN s ON u.user_id = s.user_id
),
c AS (
  SELECT user_id,
    CASE WHEN NOT (age BETWEEN 18 AND 100) THEN 'age'
         WHEN NOT (loyalty_score BETWEEN 1 AND 100) THEN 'loyalty_score'
         WHEN NOT (order_count >= 0) THEN 'order_count'
         WHEN NOT (avg_order_value >= 0) THEN 'avg_order_value'
         WHEN NOT (avg_delivery_time >= 1) THEN 'avg_delivery_time'
    END AS invalid_reason
  FROM uf)
SELECT user_id, invalid_reason IS NULL AS is_valid, invalid_reason FROM c
