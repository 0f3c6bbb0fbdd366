-- First failed input check of each distinct quote request.
WITH q AS (SELECT DISTINCT * FROM eta_requests),
c AS (
  SELECT request_id,
    CASE WHEN NOT coalesce(distance_km >= 0 AND NOT isnan(distance_km), false) THEN 'distance_km'
         WHEN NOT coalesce(lower(trim(traffic_level)) IN ('low', 'moderate', 'high'), false) THEN 'traffic_level'
         WHEN NOT coalesce(avg_speed_kmph >= 5 AND NOT isnan(avg_speed_kmph), false) THEN 'avg_speed_kmph'
         WHEN NOT coalesce(loyalty_score BETWEEN 1 AND 100, false) THEN 'loyalty_score'
         WHEN NOT coalesce(order_value >= 0 AND NOT isnan(order_value), false) THEN 'order_value'
    END AS invalid_reason
  FROM q)
SELECT request_id, invalid_reason IS NULL AS is_valid, invalid_reason FROM c
