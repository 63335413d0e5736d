SELECT line_id, order_id, user_id, product_id, product_name, product_category, quantity, item_price,
       order_timestamp, days_since_last_order, is_reorder, ingested_at
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
