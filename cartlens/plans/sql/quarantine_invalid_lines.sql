WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1),
r AS (
  SELECT line_id, order_id, list_filter([
    CASE WHEN order_timestamp IS NULL THEN 'null_order_timestamp' END,
    CASE WHEN order_timestamp < TIMESTAMP '2000-01-01 00:00:00' THEN 'epoch_order_timestamp' END,
    CASE WHEN product_category IS NULL OR trim(product_category) = '' THEN 'null_category' END,
    CASE WHEN product_name IS NULL THEN 'null_product_name' END,
    CASE WHEN item_price IS NULL THEN 'null_price' END,
    CASE WHEN item_price < 0 THEN 'negative_price' END,
    CASE WHEN user_id IS NULL THEN 'null_user' END], lambda x: x IS NOT NULL) AS reasons
  FROM valid)
SELECT line_id, order_id, reasons FROM r WHERE len(reasons) > 0
