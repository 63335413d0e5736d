WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net FROM order_lines
  WHERE order_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2),
held AS (SELECT order_id, item FROM per_item WHERE net > 0),
facts AS (SELECT order_id, max(order_timestamp) AS placed_at, max(user_id) AS user_id FROM order_lines
          WHERE order_id IN (SELECT order_id FROM per_item) GROUP BY order_id),
steps AS (SELECT * FROM (
            SELECT order_id, lead(order_id) OVER (PARTITION BY user_id ORDER BY placed_at, order_id) AS next_id
            FROM facts WHERE placed_at IS NOT NULL AND user_id IS NOT NULL)
          WHERE next_id IS NOT NULL),
x AS (SELECT item, count(*) AS cnt FROM steps JOIN held USING (order_id) GROUP BY item),
y AS (SELECT item, count(*) AS cnt FROM steps JOIN held ON held.order_id = next_id GROUP BY item),
found AS (SELECT a.item AS category, b.item AS next_category, count(*) AS steps
          FROM steps s JOIN held a ON a.order_id = s.order_id JOIN held b ON b.order_id = s.next_id GROUP BY 1, 2)
SELECT category, next_category, steps, steps / x.cnt AS confidence,
       CAST(steps * (SELECT count(*) FROM steps) AS DOUBLE) / CAST(x.cnt * y.cnt AS DOUBLE) AS lift
FROM found JOIN x ON x.item = category JOIN y ON y.item = next_category
