-- One row per rider: features with nulls as 0, rating kept.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
s AS (SELECT delivery_partner_id AS rider_id, count(*) AS rider_order_count,
             avg(delivery_time_minutes) AS rider_avg_delivery
      FROM cur WHERE delivery_partner_id IS NOT NULL GROUP BY 1),
rf AS (
  SELECT r.rider_id,
         coalesce(r.avg_speed_kmph, 0.0) AS avg_speed_kmph,
         coalesce(CAST(r.experience_months AS DOUBLE), 0.0) AS experience_months,
         coalesce(CAST(s.rider_order_count AS DOUBLE), 0.0) AS rider_order_count,
         coalesce(s.rider_avg_delivery, 0.0) AS rider_avg_delivery,
         r.rating
  FROM riders r LEFT JOIN s ON r.rider_id = s.rider_id
)
SELECT * FROM rf
