WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1)
SELECT strftime(order_timestamp, '%Y-%m') AS month_year, product_category,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM valid WHERE order_timestamp IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2
