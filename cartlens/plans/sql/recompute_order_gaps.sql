WITH o AS (
  SELECT order_id, max(order_timestamp) AS order_time, max(user_id) AS user_id,
         max(days_since_last_order) AS stated_days
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id),
k AS (SELECT * FROM o WHERE order_time IS NOT NULL AND user_id IS NOT NULL),
g AS (
  SELECT *, lag(order_time) OVER (PARTITION BY user_id ORDER BY order_time, order_id) AS prev_time FROM k)
SELECT order_id, user_id, order_time, stated_days,
       CAST(floor(epoch_us(order_time - prev_time) / 86400000000.0) AS INTEGER) AS computed_days,
       (stated_days IS NULL AND prev_time IS NULL)
         OR coalesce(stated_days = CAST(floor(epoch_us(order_time - prev_time) / 86400000000.0) AS INTEGER), false)
         AS matches
FROM g
