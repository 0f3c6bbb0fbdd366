-- MAE and R² of the travel-time rule against delivery minutes.
WITH cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
f AS (SELECT cur.delivery_time_minutes AS y,
             5.0 + 60.0 * cur.distance_km / r.avg_speed_kmph AS p
      FROM cur LEFT JOIN riders r ON cur.delivery_partner_id = r.rider_id
      WHERE cur.distance_km IS NOT NULL AND cur.delivery_time_minutes IS NOT NULL
        AND r.avg_speed_kmph > 0)
SELECT count(*) AS n, avg(abs(y - p)) AS mae,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM f
