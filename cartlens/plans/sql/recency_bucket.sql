WITH cuts AS (
  SELECT quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.5) AS q2,
         quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.75) AS q3
  FROM order_lines)
SELECT line_id, ingested_at, days_since_last_order,
       CASE WHEN days_since_last_order IS NULL THEN NULL
            WHEN days_since_last_order <= q1 THEN 'recent'
            WHEN days_since_last_order <= q2 THEN 'moderate'
            WHEN days_since_last_order <= q3 THEN 'lapsed'
            ELSE 'churned' END AS recency_bucket,
       q1, q2, q3
FROM order_lines, cuts
