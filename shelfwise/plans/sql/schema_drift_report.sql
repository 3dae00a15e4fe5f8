SELECT header, count(*) AS n_files,
  list_sort([x FOR x IN ['product_name', 'model_number', 'price_local'] IF NOT list_contains(coalesce(header, []), x)]) AS missing_required,
  list_sort(list_distinct([x FOR x IN coalesce(header, []) IF x NOT IN ('product_name', 'model_number', 'price_local', 'sale_price_local')])) AS extra_columns
FROM delivered GROUP BY header
