WITH cuts AS (
  SELECT quantile_cont(CAST(item_price AS DOUBLE), 1.0/3) AS lo, quantile_cont(CAST(item_price AS DOUBLE), 2.0/3) AS hi,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.5) AS q2,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.75) AS q3
  FROM order_lines),
s AS (
  SELECT CASE WHEN item_price IS NULL THEN NULL WHEN item_price <= lo THEN 'low' WHEN item_price <= hi THEN 'mid' ELSE 'high' END AS price_tier,
         CASE WHEN days_since_last_order IS NULL THEN NULL WHEN days_since_last_order <= q1 THEN 'recent'
              WHEN days_since_last_order <= q2 THEN 'moderate' WHEN days_since_last_order <= q3 THEN 'lapsed' ELSE 'churned' END AS recency_bucket,
         is_reorder
  FROM order_lines, cuts),
g AS (
  SELECT price_tier, recency_bucket, is_reorder, count(*) AS rows, count(*) // 5 + 1 AS baskets,
         (list_position(['low','mid','high'], price_tier) - 1) * 8 + (list_position(['recent','moderate','lapsed','churned'], recency_bucket) - 1) * 2
           + CAST(is_reorder AS INTEGER) AS seg
  FROM s WHERE price_tier IS NOT NULL AND recency_bucket IS NOT NULL AND is_reorder IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT price_tier, recency_bucket, is_reorder, rows, CAST(baskets AS BIGINT) AS baskets,
       CAST(coalesce(sum(baskets) OVER (ORDER BY seg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS first_basket_id
FROM g
