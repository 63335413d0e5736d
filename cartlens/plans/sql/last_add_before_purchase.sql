WITH lines AS (
  SELECT line_id, user_id, product_id, order_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS version FROM order_lines)
  WHERE version = 1 AND quantity > 0),
adds AS (SELECT DISTINCT event_id, user_id, product_id, channel, event_time FROM cart_events WHERE event_type = 'add')
SELECT l.line_id, a.event_id, a.channel, a.event_time
FROM lines l LEFT JOIN adds a ON a.user_id = l.user_id AND a.product_id = l.product_id AND a.event_time < l.order_timestamp
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY a.event_time DESC NULLS LAST, a.event_id DESC) = 1
