-- Per rider id: orders and mean minutes.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT delivery_partner_id AS rider_id, count(*) AS rider_order_count,
       avg(delivery_time_minutes) AS rider_avg_delivery
FROM cur WHERE delivery_partner_id IS NOT NULL GROUP BY 1
