-- z scores of the segment features over all users (population sd; sd 0 divides by 1).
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
st AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(avg_monthly_spend) ms, stddev_pop(avg_monthly_spend) ss,
              avg(loyalty_score) ml, stddev_pop(loyalty_score) sl, avg(order_count) mo, stddev_pop(order_count) so
       FROM uf)
SELECT user_id,
       (age - ma) / CASE WHEN sa > 0 THEN sa ELSE 1 END AS age_z,
       (avg_monthly_spend - ms) / CASE WHEN ss > 0 THEN ss ELSE 1 END AS avg_monthly_spend_z,
       (loyalty_score - ml) / CASE WHEN sl > 0 THEN sl ELSE 1 END AS loyalty_score_z,
       (order_count - mo) / CASE WHEN so > 0 THEN so ELSE 1 END AS order_count_z
FROM uf, st
