WITH valid AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1)
SELECT order_id, product_id,
       CAST(sum(quantity) AS BIGINT) AS net_quantity,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       count(*) AS line_count,
       CAST(sum(quantity * item_price) AS DECIMAL(38,4)) AS net_revenue,
       sum(quantity) <= 0 AS fully_returned
FROM valid GROUP BY order_id, product_id
