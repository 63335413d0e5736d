SELECT product_category, CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(38,4)) AS revenue
FROM order_lines WHERE product_category IS NOT NULL GROUP BY product_category
