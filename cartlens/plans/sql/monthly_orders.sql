SELECT strftime(order_timestamp, '%Y-%m') AS month_year, count(DISTINCT order_id) AS orders
FROM order_lines WHERE order_timestamp IS NOT NULL AND order_id IS NOT NULL
GROUP BY 1
