"""Reference SQL (DuckDB) for the recommendation jobs: a rule fires when its
antecedents are all in the basket, each item keeps its first rule in rule
order, and items rank by lift, confidence and label."""

from __future__ import annotations

from cartlens.plans.mining_sql import _rule_ctes

_ROUND = "round_even({0} * 1e4, 0) / 1e4 + 0.0"


def _matchable(source: str, rounded: bool) -> str:
    m = (lambda c: _ROUND.format(c)) if rounded else (lambda c: c)
    return f"""rr AS (
  SELECT antecedents, consequents, array_to_string(antecedents, ', ') AS al, array_to_string(consequents, ', ') AS cl,
         {m('lift')} AS lift, {m('confidence')} AS confidence, {m('support')} AS support
  FROM {source})"""


def _ranked(baskets: str, key: str) -> str:
    return f"""m AS (
  SELECT b.{key}, r.al, r.cl, r.lift, r.confidence, r.support,
         unnest(list_filter(r.consequents, lambda x: NOT list_contains(b.items, x))) AS recommended_item
  FROM {baskets} b JOIN rr r ON list_has_all(b.items, r.antecedents)),
best AS (SELECT * FROM m QUALIFY row_number() OVER (
  PARTITION BY {key}, recommended_item ORDER BY lift DESC, confidence DESC, al, cl) = 1),
rec AS (SELECT *, CAST(row_number() OVER (PARTITION BY {key} ORDER BY lift DESC, confidence DESC,
                                             recommended_item) AS INTEGER) AS rank
           FROM best QUALIFY rank <= 5)"""


_CLEAN = "list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL)))"
_OUT = "rank, recommended_item, lift, confidence, support, al || ' → ' || cl AS rule"

_SNAPSHOTS = f"""snaps AS (SELECT snapshot_id, {_CLEAN} AS items FROM cart_snapshots WHERE level = 'category')"""

RULE_MATCHES_SQL = _rule_ctes() + ",\n" + _matchable("top", True) + ",\n" + f"""{_SNAPSHOTS}
SELECT s.snapshot_id, r.al AS antecedents, r.cl AS consequents,
       unnest(list_filter(r.consequents, lambda x: NOT list_contains(s.items, x))) AS recommended_item,
       r.lift, r.confidence, r.support
FROM snaps s JOIN rr r ON list_has_all(s.items, r.antecedents) WHERE s.items IS NOT NULL"""

BATCH_RECOMMEND_SQL = _rule_ctes() + ",\n" + _matchable("top", True) + ",\n" + _SNAPSHOTS + ",\n" + \
    _ranked("snaps", "snapshot_id") + f"""
SELECT s.snapshot_id, {_OUT}
FROM snaps s LEFT JOIN rec USING (snapshot_id)"""

RECOMMEND_SQL = _rule_ctes() + ",\n" + _matchable("top", True) + ",\n" + """one AS (SELECT 0 AS basket_id, list_sort(list_distinct(['Pantry', 'Bakery'])) AS items),
""" + _ranked("one", "basket_id") + f"""
SELECT {_OUT} FROM rec"""

RECOMMEND_FROM_LAST_ORDER_SQL = _rule_ctes() + ",\n" + _matchable("top", True) + ",\n" + """users AS (SELECT DISTINCT user_id FROM order_lines WHERE user_id IS NOT NULL),
last_order AS (
  SELECT user_id, arg_max(order_id, (order_timestamp, order_id)) AS order_id FROM order_lines
  WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL AND order_id IS NOT NULL GROUP BY user_id),
last_items AS (SELECT order_id, item, sum_net FROM (
  SELECT order_id, product_category AS item, sum(quantity) AS sum_net FROM order_lines
  WHERE product_category IS NOT NULL AND order_id IN (SELECT order_id FROM last_order) GROUP BY 1, 2)),
lb AS (
  SELECT l.user_id, list_sort(coalesce(list(i.item) FILTER (WHERE i.sum_net > 0), []::VARCHAR[])) AS items
  FROM last_order l JOIN last_items i ON i.order_id = l.order_id GROUP BY l.user_id),
""" + _ranked("lb", "user_id") + f"""
SELECT u.user_id, {_OUT} FROM users u LEFT JOIN rec USING (user_id)"""

_NORMALIZED = """exp AS (
  SELECT run_label, exported_at, lift, confidence, support,
         list_sort(list_distinct(list_filter(list_transform(string_split(antecedents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS antecedents,
         list_sort(list_distinct(list_filter(list_transform(string_split(consequents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS consequents
  FROM rule_exports),
latest AS (SELECT arg_max(run_label, (last_at, run_label)) AS run_label FROM (
  SELECT run_label, max(exported_at) AS last_at FROM rule_exports GROUP BY run_label)),
lr AS (SELECT * FROM exp WHERE run_label = (SELECT run_label FROM latest))"""

RECOMMEND_WITH_EXPORTED_RULES_SQL = "WITH " + _NORMALIZED + ",\n" + _matchable("lr", False) + ",\n" + \
    _SNAPSHOTS + ",\n" + _ranked("snaps", "snapshot_id") + f"""
SELECT s.snapshot_id, {_OUT} FROM snaps s LEFT JOIN rec USING (snapshot_id)"""
