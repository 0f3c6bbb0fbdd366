WITH current_orders AS (
    SELECT order_id, user_id, epoch_us(placed_at) AS placed
    FROM delivery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), waits AS (
    SELECT lead(placed) OVER (PARTITION BY user_id ORDER BY placed, order_id) AS next_placed,
           (coalesce(next_placed, (SELECT max(placed) FROM current_orders)) - placed)
               // 86400000000 AS days
    FROM current_orders
    WHERE user_id IS NOT NULL
), counts AS (
    SELECT days, count(next_placed) AS reordered,
           sum(count(*)) OVER (ORDER BY days DESC) AS waiting
    FROM waits
    GROUP BY days
)
SELECT days, CAST(waiting AS BIGINT) AS waiting, reordered,
       product(1 - reordered / waiting) OVER (ORDER BY days) AS still_waiting
FROM counts
WHERE reordered > 0
