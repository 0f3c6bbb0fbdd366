-- The headline KPIs as display strings.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
rev AS (SELECT DISTINCT feedback_id, rating FROM feedback),
k AS (
  SELECT (SELECT count(*) FROM cur) AS total_orders,
         (SELECT avg(delivery_time_minutes) FROM cur) AS avg_delivery,
         (SELECT coalesce(sum(order_value), 0.0) FROM cur) AS revenue,
         (SELECT CAST(count(*) FILTER (WHERE rating >= 4 AND NOT isnan(rating)) AS DOUBLE)
                 / nullif(count(*), 0) * 100.0 FROM rev) AS pct
)
SELECT 'total_orders' AS metric, CAST(total_orders AS VARCHAR) AS display FROM k
UNION ALL SELECT 'avg_delivery', coalesce(format('{:.1f}', avg_delivery), 'nan') FROM k
UNION ALL SELECT 'revenue', '₹' || format('{:,}', CAST(trunc(revenue) AS BIGINT)) FROM k
UNION ALL SELECT 'positive_feedback', coalesce(format('{:.1f}', pct) || '%', 'nan') FROM k
