WITH t AS (SELECT count(*) AS n FROM order_lines),
c AS (
  SELECT 'line_id' AS column_name, count(*) FILTER (WHERE line_id IS NULL) AS null_count, 0 AS blank_count FROM order_lines
  UNION ALL SELECT 'order_id', count(*) FILTER (WHERE order_id IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL),
                   count(*) FILTER (WHERE trim(product_name) = '') FROM order_lines
  UNION ALL SELECT 'product_category', count(*) FILTER (WHERE product_category IS NULL),
                   count(*) FILTER (WHERE trim(product_category) = '') FROM order_lines
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'item_price', count(*) FILTER (WHERE item_price IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'order_timestamp', count(*) FILTER (WHERE order_timestamp IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'days_since_last_order', count(*) FILTER (WHERE days_since_last_order IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'is_reorder', count(*) FILTER (WHERE is_reorder IS NULL), 0 FROM order_lines
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0 FROM order_lines)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(blank_count AS BIGINT) AS blank_count,
       null_count / n AS null_share, n AS total_rows
FROM c, t
