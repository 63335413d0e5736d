WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1),
rev AS (
  SELECT product_category, product_id, CAST(sum(quantity * item_price) AS DECIMAL(38,4)) AS revenue
  FROM valid WHERE product_category IS NOT NULL AND item_price IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS rank FROM rev)
WHERE rank <= 3
