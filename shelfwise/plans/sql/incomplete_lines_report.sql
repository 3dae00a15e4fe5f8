SELECT * FROM (
  SELECT replace(replace(file_name, '.csv', ''), 'Shop_', '') AS country_code,
    count(*) FILTER (WHERE product_name IS NULL) AS missing_product_name,
    count(*) FILTER (WHERE model_number IS NULL) AS missing_model_number,
    count(*) FILTER (WHERE price_local IS NULL) AS missing_price_local,
    count(*) FILTER (WHERE product_name IS NULL OR model_number IS NULL OR price_local IS NULL) AS lines_dropped
  FROM mapped_lines GROUP BY 1
) WHERE lines_dropped > 0
