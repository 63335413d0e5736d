SELECT product_category, count(*) AS rows
FROM order_lines WHERE product_category IS NOT NULL GROUP BY product_category
