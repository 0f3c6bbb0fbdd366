-- Traffic indicators of each current order.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id,
       CASE WHEN lower(trim(traffic_level)) = 'high' THEN 1.0 ELSE 0.0 END AS traffic_high,
       CASE WHEN lower(trim(traffic_level)) = 'low' THEN 1.0 ELSE 0.0 END AS traffic_low,
       CASE WHEN lower(trim(traffic_level)) = 'moderate' THEN 1.0 ELSE 0.0 END AS traffic_moderate
FROM cur
