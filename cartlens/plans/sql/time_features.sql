SELECT line_id, ingested_at, order_timestamp,
       CAST(hour(order_timestamp) AS INTEGER) AS hour,
       dayname(order_timestamp) AS day_of_week,
       monthname(order_timestamp) AS month,
       coalesce(isodow(order_timestamp) >= 6, false) AS is_weekend
FROM order_lines
