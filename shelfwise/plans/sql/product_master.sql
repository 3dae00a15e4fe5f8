, coded AS (
  SELECT *, translate(regexp_replace(model_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
  FROM kept_feed_lines
), texts AS (
  SELECT code, field, regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS value
  FROM (SELECT code, product_name, category, color, description FROM coded) UNPIVOT (value FOR field IN (product_name, category, color, description))
), usual AS (
  SELECT code, field, value, row_number() OVER (PARTITION BY code, field ORDER BY count(*) DESC, value) AS place FROM texts GROUP BY code, field, value
), named AS (
  SELECT code, max(value) FILTER (field = 'product_name') AS product_name, max(value) FILTER (field = 'category') AS category,
    max(value) FILTER (field = 'color') AS color, max(value) FILTER (field = 'description') AS description
  FROM usual WHERE place = 1 GROUP BY code
), sets AS (
  SELECT code, coalesce(list_sort(list(DISTINCT size_label) FILTER (size_label IS NOT NULL)), []) AS sizes,
    coalesce(list_sort(list(DISTINCT gtin) FILTER (gtin IS NOT NULL)), []) AS barcodes, list_sort(list(DISTINCT market)) AS markets, count(*) AS lines
  FROM coded GROUP BY code
)
SELECT code AS model_code, product_name, category, color, description, sizes, barcodes, markets, lines FROM sets JOIN named USING (code)
