WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net FROM order_lines
  WHERE order_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2),
nb AS (SELECT count(DISTINCT order_id) AS n FROM per_item),
held AS (SELECT order_id, item FROM per_item WHERE net > 0),
single AS (SELECT item, count(*) AS cnt FROM held GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.pair_count, sa.cnt AS count_a, sb.cnt AS count_b,
       p.pair_count / (SELECT n FROM nb) AS support,
       CAST(p.pair_count * (SELECT n FROM nb) AS DOUBLE) / CAST(sa.cnt * sb.cnt AS DOUBLE) AS lift
FROM pairs p JOIN single sa ON sa.item = p.item_a JOIN single sb ON sb.item = p.item_b
