WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net
  FROM order_lines
  WHERE order_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY order_id, product_category)
SELECT order_id,
       list_sort(coalesce(list(item) FILTER (WHERE net > 0), []::VARCHAR[])) AS items
FROM per_item GROUP BY order_id
