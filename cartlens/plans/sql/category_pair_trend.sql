WITH per_item AS (
  SELECT strftime(order_timestamp, '%Y-%m') AS month, order_id, product_category AS item, sum(quantity) AS net
  FROM order_lines
  WHERE order_timestamp IS NOT NULL AND order_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2, 3),
months AS (SELECT month, count(DISTINCT order_id) AS n FROM per_item GROUP BY month),
held AS (SELECT month, order_id, item FROM per_item WHERE net > 0),
single AS (SELECT month, item, count(*) AS cnt FROM held GROUP BY 1, 2),
pairs AS (SELECT a.month, a.item AS item_a, b.item AS item_b, count(*) AS cnt
          FROM held a JOIN held b ON a.month = b.month AND a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2, 3),
grid AS (SELECT m.month, m.n, p.item_a, p.item_b FROM months m, (SELECT DISTINCT item_a, item_b FROM pairs) p)
SELECT g.month, g.item_a, g.item_b, coalesce(p.cnt, 0) AS pair_count,
       CAST(coalesce(p.cnt, 0) * g.n AS DOUBLE) / CAST(a.cnt * b.cnt AS DOUBLE) AS lift
FROM grid g
LEFT JOIN pairs p ON p.month = g.month AND p.item_a = g.item_a AND p.item_b = g.item_b
LEFT JOIN single a ON a.month = g.month AND a.item = g.item_a
LEFT JOIN single b ON b.month = g.month AND b.item = g.item_b
