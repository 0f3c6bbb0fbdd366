WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), deliveries AS (
  SELECT delivery_partner_id AS rider_id, epoch_us(placed_at) AS start,
    epoch_us(placed_at) + round(delivery_time_minutes * 60000000)::BIGINT AS stop
  FROM current_orders WHERE delivery_time_minutes > 0 AND NOT isnan(delivery_time_minutes)
), reached AS (
  SELECT *, max(stop) OVER (PARTITION BY rider_id ORDER BY start, stop
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM deliveries
), busy AS (
  SELECT rider_id, count(*) AS deliveries,
    sum(greatest(0, stop - greatest(start, coalesce(busy_until, start)))) / 60000000.0 AS minutes
  FROM reached GROUP BY rider_id
), at_start AS (
  SELECT s.rider_id, s.start, count(*) AS under_way
  FROM (SELECT DISTINCT rider_id, start FROM deliveries) s
  JOIN deliveries d ON d.rider_id = s.rider_id AND d.start <= s.start AND d.stop > s.start
  GROUP BY s.rider_id, s.start
), most AS (SELECT rider_id, max(under_way) AS most FROM at_start GROUP BY rider_id)
SELECT r.rider_id, coalesce(deliveries, 0) AS deliveries,
  coalesce(minutes, 0)::DOUBLE AS busy_minutes, coalesce(most, 0) AS most_at_once
FROM riders r LEFT JOIN busy USING (rider_id) LEFT JOIN most USING (rider_id)
