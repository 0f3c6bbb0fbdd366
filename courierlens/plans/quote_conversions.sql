WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), asked AS (
  SELECT DISTINCT request_id, user_id, requested_at FROM eta_requests
), matched AS (
  SELECT a.request_id, o.order_id, o.placed_at, o.delivery_time_minutes
  FROM asked a JOIN current_orders o ON o.user_id = a.user_id AND o.placed_at >= a.requested_at
  QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY o.placed_at, o.order_id) = 1
)
SELECT a.request_id, a.user_id, a.requested_at::TIMESTAMP AS requested_at, m.order_id,
  m.placed_at::TIMESTAMP AS placed_at, m.delivery_time_minutes
FROM asked a LEFT JOIN matched m USING (request_id)
