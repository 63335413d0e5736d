WITH cuts AS (
  SELECT quantile_cont(CAST(item_price AS DOUBLE), 1.0/3) AS lo, quantile_cont(CAST(item_price AS DOUBLE), 2.0/3) AS hi,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.5) AS q2,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.75) AS q3
  FROM order_lines),
g AS (
  SELECT count(*) AS n FROM order_lines, cuts
  WHERE item_price IS NOT NULL AND days_since_last_order IS NOT NULL AND is_reorder IS NOT NULL
  GROUP BY CASE WHEN item_price <= lo THEN 0 WHEN item_price <= hi THEN 1 ELSE 2 END,
           CASE WHEN days_since_last_order <= q1 THEN 0 WHEN days_since_last_order <= q2 THEN 1
                WHEN days_since_last_order <= q3 THEN 2 ELSE 3 END, is_reorder)
SELECT CAST(sum(n // 5 + CASE WHEN n % 5 > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_baskets,
       sum(n) / nullif(sum(n // 5 + CASE WHEN n % 5 > 0 THEN 1 ELSE 0 END), 0) AS avg_rows_per_basket
FROM g
