WITH cuts AS (
  SELECT quantile_cont(CAST(item_price AS DOUBLE), 1.0/3) AS cut_low,
         quantile_cont(CAST(item_price AS DOUBLE), 2.0/3) AS cut_high
  FROM order_lines)
SELECT line_id, ingested_at, item_price,
       CASE WHEN item_price IS NULL THEN NULL
            WHEN CAST(item_price AS DOUBLE) <= cut_low THEN 'low'
            WHEN CAST(item_price AS DOUBLE) <= cut_high THEN 'mid'
            ELSE 'high' END AS price_tier,
       cut_low, cut_high
FROM order_lines, cuts
