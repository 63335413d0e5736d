WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net
  FROM order_lines WHERE order_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY order_id, product_category),
sizes AS (SELECT order_id, CAST(count(*) FILTER (WHERE net > 0) AS INTEGER) AS size FROM per_item GROUP BY order_id)
SELECT size, count(*) AS baskets, count(*) / (SELECT count(*) FROM sizes) AS share
FROM sizes GROUP BY size
