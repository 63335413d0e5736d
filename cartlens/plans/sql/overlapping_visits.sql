WITH clicks AS (SELECT DISTINCT event_id, device_id, event_time, product_id FROM cart_events),
marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM clicks
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time, event_id)),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS visit FROM marked),
visits AS (
  SELECT device_id, min(event_time) AS starts, max(event_time) AS ends, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) AS products
  FROM numbered GROUP BY device_id, visit)
SELECT a.device_id AS device_a, a.starts AS start_a, b.device_id AS device_b, b.starts AS start_b,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end,
       list_sort(list_intersect(a.products, b.products)) AS shared_products
FROM visits a JOIN visits b ON a.device_id < b.device_id AND a.starts <= b.ends AND b.starts <= a.ends
WHERE len(list_intersect(a.products, b.products)) > 0
