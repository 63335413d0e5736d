SELECT count(*) AS total_rows, count(DISTINCT order_id) AS unique_orders, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products, count(DISTINCT product_category) AS unique_categories,
       CAST(min(order_timestamp) AS DATE) AS first_date, CAST(max(order_timestamp) AS DATE) AS last_date
FROM order_lines
