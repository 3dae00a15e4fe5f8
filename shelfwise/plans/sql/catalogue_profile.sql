SELECT 'product_name' AS column_name, count(*) AS total_rows, count(*) - count(product_name) AS null_count, count(DISTINCT product_name) AS distinct_count FROM processed
UNION ALL SELECT 'model_number' AS column_name, count(*) AS total_rows, count(*) - count(model_number) AS null_count, count(DISTINCT model_number) AS distinct_count FROM processed
UNION ALL SELECT 'price_local' AS column_name, count(*) AS total_rows, count(*) - count(price_local) AS null_count, count(DISTINCT CAST(price_local AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'sale_price_local' AS column_name, count(*) AS total_rows, count(*) - count(sale_price_local) AS null_count, count(DISTINCT CAST(sale_price_local AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'country_code' AS column_name, count(*) AS total_rows, count(*) - count(country_code) AS null_count, count(DISTINCT country_code) AS distinct_count FROM processed
UNION ALL SELECT 'is_on_sale' AS column_name, count(*) AS total_rows, count(*) - count(is_on_sale) AS null_count, count(DISTINCT CAST(is_on_sale AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'discount_percent' AS column_name, count(*) AS total_rows, count(*) - count(discount_percent) AS null_count, count(DISTINCT CAST(discount_percent AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'exchange_rate_to_usd' AS column_name, count(*) AS total_rows, count(*) - count(exchange_rate_to_usd) AS null_count, count(DISTINCT CAST(exchange_rate_to_usd AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'price_usd' AS column_name, count(*) AS total_rows, count(*) - count(price_usd) AS null_count, count(DISTINCT CAST(price_usd AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'current_price_usd' AS column_name, count(*) AS total_rows, count(*) - count(current_price_usd) AS null_count, count(DISTINCT CAST(current_price_usd AS VARCHAR)) AS distinct_count FROM processed
UNION ALL SELECT 'size_label' AS column_name, count(*) AS total_rows, count(*) - count(size_label) AS null_count, count(DISTINCT size_label) AS distinct_count FROM processed
