WITH kept AS (
  SELECT * FROM order_lines WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_timestamp IS NOT NULL),
orders AS (SELECT user_id, order_id, min(order_timestamp) AS t FROM kept GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM orders WINDOW w AS (PARTITION BY user_id ORDER BY t, order_id)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY t, order_id ROWS UNBOUNDED PRECEDING) AS sess
  FROM flagged),
sess AS (SELECT *, min(t) OVER (PARTITION BY user_id, sess) AS session_start FROM numbered),
spans AS (SELECT user_id, session_start, max(t) AS session_end, count(DISTINCT order_id) AS order_count
          FROM sess GROUP BY 1, 2),
per_item AS (
  SELECT s.user_id, s.session_start, k.product_category AS item, sum(k.quantity) AS net
  FROM kept k JOIN sess s ON s.user_id = k.user_id AND s.order_id = k.order_id
  WHERE k.product_category IS NOT NULL GROUP BY 1, 2, 3),
items AS (SELECT user_id, session_start, list_sort(list(item) FILTER (WHERE net > 0)) AS items
          FROM per_item GROUP BY 1, 2)
SELECT sp.user_id, sp.session_start, sp.session_end, sp.order_count,
       coalesce(i.items, []::VARCHAR[]) AS items
FROM spans sp LEFT JOIN items i ON i.user_id = sp.user_id AND i.session_start = sp.session_start
