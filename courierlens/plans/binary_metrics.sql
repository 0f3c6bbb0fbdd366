-- Accuracy, precision, recall, F1 of the loyalty rule for the high-value flag.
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
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE high_value_flag = 1 AND loyalty_score >= 80) AS tp,
             count(*) FILTER (WHERE high_value_flag <> 1 AND loyalty_score >= 80) AS fp,
             count(*) FILTER (WHERE high_value_flag = 1 AND loyalty_score < 80) AS fn,
             count(*) FILTER (WHERE high_value_flag <> 1 AND loyalty_score < 80) AS tn
      FROM uf)
SELECT n, coalesce((tp + tn) / nullif(CAST(n AS DOUBLE), 0), 0) AS accuracy,
       coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
       coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
       coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1
FROM c
