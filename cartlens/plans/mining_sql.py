"""Reference SQL (DuckDB) for the mining jobs, over the order_lines table.

Itemsets are counted by ordered self-joins of basket memberships, one level
deeper than the longest itemset the tables hold, so a missed length shows up
as a difference.  Rules split each itemset by bit masks and score the twelve
measures from the four counts.
"""

from __future__ import annotations

_MAX_LEVEL = 10


def _itemset_ctes(item: str = "product_category", min_support: float = 0.05, max_level: int = _MAX_LEVEL) -> str:
    parts = [f"""per_item AS (
  SELECT order_id, {item} AS item, sum(quantity) AS net FROM order_lines
  WHERE order_id IS NOT NULL AND {item} IS NOT NULL GROUP BY order_id, {item}),
nb AS (SELECT count(DISTINCT order_id) AS n FROM per_item),
held AS (SELECT order_id, item FROM per_item WHERE net > 0),
l1 AS (SELECT item AS i1, count(*) AS freq FROM held GROUP BY item
       HAVING count(*) / (SELECT n FROM nb) >= {min_support}),
b1 AS (SELECT h.order_id, h.item FROM held h JOIN l1 ON h.item = l1.i1),
m1 AS (SELECT order_id, item AS i1 FROM b1)"""]
    for k in range(2, max_level + 1):
        prev = ", ".join(f"i{j}" for j in range(1, k))
        cols = ", ".join(f"m.i{j}" for j in range(1, k))
        parts.append(f"""m{k} AS (SELECT m.order_id, {cols}, c.item AS i{k} FROM m{k-1} m
       JOIN l{k-1} USING ({prev}) JOIN b1 c ON c.order_id = m.order_id AND c.item > m.i{k-1}),
l{k} AS (SELECT {", ".join(f"i{j}" for j in range(1, k + 1))}, count(*) AS freq FROM m{k} GROUP BY ALL
       HAVING count(*) / (SELECT n FROM nb) >= {min_support})""")
    union = " UNION ALL ".join(
        f"SELECT [{', '.join(f'i{j}' for j in range(1, k + 1))}] AS itemsets, freq FROM l{k}"
        for k in range(1, max_level + 1))
    parts.append(f"""fi AS (SELECT itemsets, freq, freq / (SELECT n FROM nb) AS support,
       CAST(len(itemsets) AS INTEGER) AS length, (SELECT n FROM nb) AS n_baskets FROM ({union}))""")
    return "WITH " + ",\n".join(parts)


def _rule_ctes(item: str = "product_category", min_support: float = 0.05) -> str:
    return _itemset_ctes(item, min_support) + """,
splits AS (
  SELECT itemsets, freq AS j, n_baskets,
         unnest(range(1, CAST(pow(2, len(itemsets)) AS BIGINT) - 1)) AS mask
  FROM fi WHERE len(itemsets) >= 2),
sides AS (
  SELECT list_filter(itemsets, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(itemsets, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents, j, n_baskets
  FROM splits),
counted AS (
  SELECT s.antecedents, s.consequents, fa.freq AS a, fc.freq AS c, s.j, s.n_baskets
  FROM sides s JOIN fi fa ON fa.itemsets = s.antecedents JOIN fi fc ON fc.itemsets = s.consequents),
scored AS (
  SELECT antecedents, consequents,
         a / n_baskets AS antecedent_support, c / n_baskets AS consequent_support, j / n_baskets AS support,
         j / a AS confidence, CAST(j * n_baskets AS DOUBLE) / CAST(a * c AS DOUBLE) AS lift,
         1.0::DOUBLE AS representativity,
         j / n_baskets - (a / n_baskets) * (c / n_baskets) AS leverage,
         CASE WHEN j = a THEN 'Infinity'::DOUBLE ELSE (1 - c / n_baskets) / (1 - j / a) END AS conviction,
         CASE WHEN greatest((j / n_baskets) * (1 - a / n_baskets), (a / n_baskets) * (c / n_baskets - j / n_baskets)) = 0
              THEN 0.0
              ELSE (j / n_baskets - (a / n_baskets) * (c / n_baskets))
                   / greatest((j / n_baskets) * (1 - a / n_baskets), (a / n_baskets) * (c / n_baskets - j / n_baskets))
              END AS zhangs_metric,
         j / (a + c - j) AS jaccard,
         CASE WHEN c = n_baskets THEN 0.0 ELSE (j / a - c / n_baskets) / (1 - c / n_baskets) END AS certainty,
         (j / a + j / c) / 2 AS kulczynski
  FROM counted),
pruned AS (SELECT * FROM scored WHERE lift >= 1.0),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedents, ', '),
                                 array_to_string(consequents, ', ')) AS INTEGER) AS rank, *
  FROM pruned WHERE confidence >= 0.3 AND lift >= 1.0),
top AS (SELECT * FROM ranked WHERE rank <= 50)"""


_METRICS = ("antecedent_support, consequent_support, support, confidence, lift, representativity, leverage, "
            "conviction, zhangs_metric, jaccard, certainty, kulczynski")


def _rounded(col: str) -> str:
    return f"round_even({col} * 1e4, 0) / 1e4 + 0.0 AS {col}"


_FORMATTED = (f"array_to_string(antecedents, ', ') AS antecedents, array_to_string(consequents, ', ') AS consequents, "
              f"antecedent_support, consequent_support, {_rounded('support')}, {_rounded('confidence')}, "
              f"{_rounded('lift')}, representativity, {_rounded('leverage')}, "
              f"CASE WHEN isinf(conviction) THEN conviction ELSE round_even(conviction * 1e4, 0) / 1e4 + 0.0 END "
              f"AS conviction, zhangs_metric, jaccard, certainty, kulczynski")

FREQUENT_ITEMSETS_SQL = _itemset_ctes() + "\nSELECT itemsets, freq, support, length FROM fi"
ASSOCIATION_RULES_SQL = _rule_ctes() + "\nSELECT antecedents, consequents, a, c, j, n_baskets FROM counted"
RULE_METRICS_SQL = _rule_ctes() + "\nSELECT * FROM scored"
PRUNE_RULES_SQL = _rule_ctes() + "\nSELECT * FROM pruned"
TOP_RULES_SQL = _rule_ctes() + f"\nSELECT rank, antecedents, consequents, {_METRICS} FROM top"
FORMAT_RULES_SQL = _rule_ctes() + f"\nSELECT {_FORMATTED} FROM top"
WRITE_RULES_SQL = FORMAT_RULES_SQL
PRODUCT_RULES_SQL = (_rule_ctes("product_name", 0.01)
                     + "\nSELECT rank, antecedents, consequents, support, confidence, lift FROM top")
ITEMSET_SIZE_COUNTS_SQL = _itemset_ctes() + "\nSELECT length, count(*) AS itemsets FROM fi GROUP BY length"
MAXIMAL_ITEMSETS_SQL = _itemset_ctes() + """
SELECT x.itemsets, x.freq, x.support, x.length FROM fi x
WHERE NOT EXISTS (SELECT 1 FROM fi y WHERE y.length > x.length AND list_has_all(y.itemsets, x.itemsets))"""
CLOSED_ITEMSETS_SQL = _itemset_ctes() + """
SELECT x.itemsets, x.freq, x.support, x.length FROM fi x
WHERE NOT EXISTS (SELECT 1 FROM fi y WHERE y.length > x.length AND y.freq = x.freq
                  AND list_has_all(y.itemsets, x.itemsets))"""
SUPPORT_HISTOGRAM_SQL = _itemset_ctes() + """,
st AS (SELECT min(freq) AS fmin, max(freq) AS fmax, min(support) AS lo, max(support) AS hi FROM fi),
binned AS (
  SELECT CASE WHEN fmax = fmin THEN 10 ELSE least(19, CAST(floor(20 * (freq - fmin) / (fmax - fmin)) AS INTEGER)) END AS bin
  FROM fi, st),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT g.bin,
       CASE WHEN fmax = fmin THEN lo - 0.5 + g.bin * (1.0 / 20) ELSE lo + g.bin * ((hi - lo) / 20) END AS bin_start,
       CASE WHEN fmax = fmin THEN lo - 0.5 + (g.bin + 1) * (1.0 / 20) ELSE lo + (g.bin + 1) * ((hi - lo) / 20) END AS bin_end,
       CAST((SELECT count(*) FROM binned b WHERE b.bin = g.bin) AS BIGINT) AS itemsets
FROM grid g, st WHERE st.fmin IS NOT NULL"""
RULE_SCATTER_SQL = _rule_ctes() + """
SELECT rank, array_to_string(antecedents, ', ') AS antecedents, array_to_string(consequents, ', ') AS consequents,
       support, confidence, lift, lift * 80 AS point_size FROM top"""
RULE_GRAPH_EDGES_SQL = _rule_ctes() + f""",
f AS (SELECT {_FORMATTED} FROM top WHERE rank <= 30)
SELECT antecedents AS src, consequents AS dst, lift AS weight, confidence,
       lift / (SELECT max(lift) FROM f) AS color, 1 + 4 * confidence AS width FROM f"""
RULE_GRAPH_NODES_SQL = _rule_ctes() + f""",
f AS (SELECT {_FORMATTED} FROM top WHERE rank <= 30),
ends AS (SELECT antecedents AS node FROM f UNION ALL SELECT consequents FROM f)
SELECT node, count(*) AS degree, count(*) * 300 + 500 AS size FROM ends GROUP BY node"""
