WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1)
SELECT v.line_id, v.product_id,
       CASE WHEN v.product_category IS NOT NULL AND trim(v.product_category) <> '' THEN v.product_category
            ELSE p.product_category END AS product_category,
       CASE WHEN v.product_category IS NOT NULL AND trim(v.product_category) <> '' THEN 'line'
            WHEN p.product_category IS NOT NULL THEN 'catalogue' ELSE 'none' END AS source
FROM valid v LEFT JOIN products p ON p.product_id = v.product_id
