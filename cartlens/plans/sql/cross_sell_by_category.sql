WITH per_item AS (
  SELECT order_id, product_category AS item, sum(quantity) AS net FROM order_lines
  WHERE order_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2),
nb AS (SELECT count(DISTINCT order_id) AS n FROM per_item),
held AS (SELECT order_id, item FROM per_item WHERE net > 0),
single AS (SELECT item, count(*) AS cnt FROM held GROUP BY item),
pairs AS (SELECT a.item AS item, b.item AS partner, count(*) AS both_count
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item <> b.item GROUP BY 1, 2),
scored AS (
  SELECT p.item, p.partner, p.both_count / si.cnt AS confidence,
         CAST(p.both_count * (SELECT n FROM nb) AS DOUBLE) / CAST(si.cnt * sp.cnt AS DOUBLE) AS lift
  FROM pairs p JOIN single si ON si.item = p.item JOIN single sp ON sp.item = p.partner)
SELECT item, CAST(rank AS INTEGER) AS rank, partner, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY confidence DESC, lift DESC, partner) AS rank FROM scored)
WHERE rank <= 3
