WITH rates AS (
  SELECT product_category,
         100.0 * count(*) FILTER (WHERE is_reorder) / nullif(count(is_reorder), 0) AS reorder_pct
  FROM order_lines WHERE product_category IS NOT NULL GROUP BY product_category)
SELECT product_category, reorder_pct,
       coalesce(reorder_pct > (SELECT avg(reorder_pct) FROM rates), false) AS above_mean
FROM rates
