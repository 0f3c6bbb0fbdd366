WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT o.order_id, o.user_id, o.placed_at::TIMESTAMP AS placed_at,
  count(p.order_id) AS order_count, avg(p.order_value) AS avg_order_value,
  avg(p.delivery_time_minutes) FILTER (
    epoch_us(p.placed_at) + round(p.delivery_time_minutes * 60000000) <= epoch_us(o.placed_at)
  ) AS avg_delivery_time
FROM current_orders o
LEFT JOIN current_orders p ON p.user_id = o.user_id AND p.placed_at < o.placed_at
GROUP BY o.order_id, o.user_id, o.placed_at
