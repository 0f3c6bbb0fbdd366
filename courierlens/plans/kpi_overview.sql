-- Headline KPIs over current orders and distinct reviews.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
rev AS (SELECT DISTINCT feedback_id, rating FROM feedback)
SELECT (SELECT count(*) FROM cur) AS total_orders,
       (SELECT avg(delivery_time_minutes) FROM cur) AS avg_delivery_minutes,
       (SELECT coalesce(sum(order_value), 0.0) FROM cur) AS revenue,
       (SELECT CAST(count(*) FILTER (WHERE rating >= 4 AND NOT isnan(rating)) AS DOUBLE)
               / nullif(count(*), 0) * 100.0 FROM rev) AS positive_feedback_pct
