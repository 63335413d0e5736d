WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net
  FROM order_lines WHERE order_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY order_id, product_category),
sizes AS (SELECT order_id, CAST(count(*) FILTER (WHERE net > 0) AS INTEGER) AS size FROM per_item GROUP BY order_id)
SELECT count(*) AS count, avg(size) AS mean, stddev_samp(size) AS stddev, min(size) AS min,
       quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
       max(size) AS max
FROM sizes
