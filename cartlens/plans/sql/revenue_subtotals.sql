WITH lines AS (
  SELECT *, strftime(order_timestamp, '%Y-%m') AS month_year FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1)
SELECT grouping(month_year) = 1 AS all_months, grouping(product_category) = 1 AS all_categories, grouping(is_reorder) = 1 AS all_reorder,
       month_year, product_category, is_reorder, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(38, 4)) AS revenue, count(DISTINCT order_id) AS orders
FROM lines GROUP BY CUBE (month_year, product_category, is_reorder)
