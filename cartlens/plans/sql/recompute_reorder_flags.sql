WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1),
f AS (
  SELECT user_id, product_id, min(order_timestamp) AS first_time FROM valid
  WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT v.line_id, v.is_reorder,
         CASE WHEN v.user_id IS NULL OR v.order_timestamp IS NULL THEN NULL
              ELSE v.order_timestamp > f.first_time END AS computed_reorder
  FROM valid v LEFT JOIN f ON f.user_id = v.user_id AND f.product_id IS NOT DISTINCT FROM v.product_id)
SELECT line_id, is_reorder, computed_reorder, coalesce(is_reorder = computed_reorder, false) AS matches FROM c
