WITH n AS (
  SELECT export_id, run_label, exported_at, lift,
         list_sort(list_distinct(list_filter(list_transform(string_split(antecedents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS antecedents,
         list_sort(list_distinct(list_filter(list_transform(string_split(consequents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS consequents
  FROM rule_exports)
SELECT antecedents, consequents, count(DISTINCT run_label) AS runs, min(exported_at) AS first_exported,
       max(exported_at) AS last_exported, arg_max(lift, (exported_at, export_id)) AS latest_lift
FROM n GROUP BY antecedents, consequents
