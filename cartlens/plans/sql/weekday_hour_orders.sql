SELECT dayname(order_timestamp) AS day_of_week, CAST(hour(order_timestamp) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, bool_or(isodow(order_timestamp) >= 6) AS is_weekend
FROM order_lines WHERE order_timestamp IS NOT NULL AND order_id IS NOT NULL
GROUP BY 1, 2
