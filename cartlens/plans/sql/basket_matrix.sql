WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net
  FROM order_lines
  WHERE order_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY order_id, product_category),
baskets AS (SELECT DISTINCT order_id FROM per_item),
items AS (SELECT DISTINCT product_category AS item FROM order_lines WHERE product_category IS NOT NULL)
SELECT b.order_id, i.item, CAST(coalesce(p.net > 0, false) AS INTEGER) AS present
FROM baskets b CROSS JOIN items i
LEFT JOIN per_item p ON p.order_id = b.order_id AND p.item = i.item
