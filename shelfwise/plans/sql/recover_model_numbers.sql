, codes AS (
  SELECT gtin, model_number, row_number() OVER (PARTITION BY gtin ORDER BY count(*) DESC, model_number) AS place
  FROM kept_feed_lines WHERE gtin IS NOT NULL GROUP BY gtin, model_number
), unnumbered AS (
  SELECT file_path, line_no, file_name, gtin FROM mapped_lines WHERE model_number IS NULL
  UNION ALL
  SELECT l.file_path, l.line_no, c.file_name, CASE WHEN l.gtin NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN l.gtin END
  FROM listings l JOIN classified_files c ON l.file_path = c.file_path
  WHERE c.reason = 'missing_column' AND list_contains(c.header, 'product_name') AND list_contains(c.header, 'price_local')
    AND l.file_path NOT IN (SELECT file_path FROM extra_field_files)
)
SELECT u.file_path, u.line_no, replace(replace(u.file_name, '.csv', ''), 'Shop_', '') AS country_code, u.gtin, k.model_number AS recovered_model_number
FROM unnumbered u LEFT JOIN codes k ON u.gtin = k.gtin AND k.place = 1
