-- Per rider id and UTC month: orders, delivered orders, mean delivery minutes.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT delivery_partner_id AS rider_id,
       CAST(date_trunc('month', CAST(timezone('UTC', placed_at) AS DATE)) AS DATE) AS month,
       count(*) AS orders, count(delivery_time_minutes) AS delivered,
       avg(delivery_time_minutes) AS avg_delivery_minutes
FROM cur WHERE delivery_partner_id IS NOT NULL
GROUP BY 1, 2
