, d AS (
  SELECT file_path, count(*) AS n FROM kept_raw_lines GROUP BY file_path, product_id, product_name, model_number, price_local, sale_price_local, size_label, color, category, gtin, rating, review_count, product_url, description, captured_at, gender, country_code
)
SELECT file_path, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated_lines FROM d GROUP BY 1
