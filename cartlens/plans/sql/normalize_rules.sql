SELECT export_id, run_label,
       list_sort(list_distinct(list_filter(list_transform(string_split(antecedents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS antecedents,
       list_sort(list_distinct(list_filter(list_transform(string_split(consequents, ','), lambda x: trim(x)), lambda x: x <> ''))) AS consequents,
       support, confidence, lift, leverage, conviction
FROM rule_exports
