WITH current_orders AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), active AS (
  SELECT DISTINCT user_id, date_trunc('month', placed_at::TIMESTAMP)::DATE AS month
  FROM current_orders WHERE user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
  count(*) AS customers, count(*) / any_value(size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
