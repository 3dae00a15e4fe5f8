-- Processed catalogue from the landed feed tables, for DuckDB.
-- Views: feed_files, listings, fx_rates.  Defines the CTEs classified_files,
-- mapped_lines, kept_feed_lines, cleaned, processed, kept_priced_lines,
-- kept_raw_lines and price_points; a report appends its own CTEs and SELECT.
WITH delivered AS (
  SELECT f.file_path, f.file_name, f.drop_id, f.received_at, f.header
  FROM feed_files f
  WHERE f.file_name LIKE '%.csv' AND len(string_split(f.file_path, '/')) = 3
),
extra_field_files AS (
  SELECT DISTINCT file_path FROM listings WHERE overflow IS NOT NULL AND overflow <> ''
),
classified_files AS (
  SELECT d.*,
    CASE WHEN lower(d.file_name) LIKE '%global%' THEN 'skipped'
         WHEN d.header IS NULL OR len(d.header) = 0 THEN 'rejected'
         WHEN NOT (list_contains(d.header, 'product_name') AND list_contains(d.header, 'model_number')
                   AND list_contains(d.header, 'price_local')) THEN 'rejected'
         WHEN e.file_path IS NOT NULL THEN 'rejected'
         ELSE 'kept' END AS status,
    CASE WHEN lower(d.file_name) LIKE '%global%' THEN NULL
         WHEN d.header IS NULL OR len(d.header) = 0 THEN 'no_header'
         WHEN NOT (list_contains(d.header, 'product_name') AND list_contains(d.header, 'model_number')
                   AND list_contains(d.header, 'price_local')) THEN 'missing_column'
         WHEN e.file_path IS NOT NULL THEN 'extra_field' END AS reason
  FROM delivered d LEFT JOIN extra_field_files e USING (file_path)
),
mapped_lines AS (
  SELECT l.file_path, l.line_no, c.file_name, c.drop_id, c.received_at, l.captured_at AS captured_ts,
    CASE WHEN l.product_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.product_name END AS product_name,
    CASE WHEN l.model_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.model_number END AS model_number,
    CASE WHEN l.price_local IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.price_local END AS price_local,
    CASE WHEN l.sale_price_local IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.sale_price_local END AS sale_price_local,
    CASE WHEN l.product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.product_id END AS product_id,
    CASE WHEN l.size_label IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.size_label END AS size_label,
    CASE WHEN l.color IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.color END AS color,
    CASE WHEN l.category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.category END AS category,
    CASE WHEN l.gtin IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.gtin END AS gtin,
    CASE WHEN l.rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.rating END AS rating,
    CASE WHEN l.review_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.review_count END AS review_count,
    CASE WHEN l.product_url IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.product_url END AS product_url,
    CASE WHEN l.description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.description END AS description,
    CASE WHEN l.gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.gender END AS gender,
    strftime(timezone('UTC', l.captured_at), '%Y-%m-%d %H:%M:%S.%f') AS captured_at
  FROM listings l JOIN classified_files c ON l.file_path = c.file_path AND c.status = 'kept'
),
kept_feed_lines AS (
  SELECT *, replace(replace(file_name, '.csv', ''), 'Shop_', '') AS market
  FROM mapped_lines
  WHERE product_name IS NOT NULL AND model_number IS NOT NULL AND price_local IS NOT NULL
),
cleaned AS (
  SELECT DISTINCT product_name, model_number, price_local, sale_price_local,
    replace(file_name, '.csv', '') AS country_code, product_id, size_label, color, category, gtin,
    rating, review_count, product_url, description, captured_at, gender
  FROM kept_feed_lines
),
parsed AS (
  SELECT c.*,
    TRY_CAST(NULLIF(regexp_replace(c.price_local, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price_num,
    TRY_CAST(NULLIF(regexp_replace(c.sale_price_local, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS sale_num,
    replace(c.country_code, 'Shop_', '') AS market
  FROM cleaned c
),
priced AS (
  SELECT *,
    CASE WHEN price_num IS NOT NULL THEN greatest(price_num, coalesce(sale_num, price_num)) END AS list_p,
    CASE WHEN price_num IS NOT NULL THEN least(price_num, coalesce(sale_num, price_num)) END AS cur_p
  FROM parsed
),
processed AS (
  SELECT p.product_name, p.model_number, p.price_num AS price_local, p.sale_num AS sale_price_local,
    p.market AS country_code,
    coalesce(p.cur_p < p.list_p, false) AS is_on_sale,
    CASE WHEN coalesce(p.cur_p < p.list_p, false)
         THEN round_even(((p.list_p - p.cur_p) / p.list_p * 100.0) * 10.0, 0) / 10.0
         ELSE 0.0 END AS discount_percent,
    CAST(r.units_per_usd AS DOUBLE) AS exchange_rate_to_usd,
    round_even(p.list_p / CAST(r.units_per_usd AS DOUBLE) * 100.0, 0) / 100.0 AS price_usd,
    round_even(p.cur_p / CAST(r.units_per_usd AS DOUBLE) * 100.0, 0) / 100.0 AS current_price_usd,
    p.size_label, p.category
  FROM priced p LEFT JOIN fx_rates r ON p.market = r.country_code
),
kept_priced_lines AS (
  SELECT k.*,
    CASE WHEN pn IS NOT NULL THEN greatest(pn, coalesce(sn, pn)) END AS list_local,
    CASE WHEN pn IS NOT NULL THEN least(pn, coalesce(sn, pn)) END AS current_local
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price_local, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS pn,
               TRY_CAST(NULLIF(regexp_replace(sale_price_local, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS sn
        FROM kept_feed_lines) k
),
kept_raw_lines AS (
  SELECT l.*, c.received_at AS file_received_at
  FROM listings l JOIN classified_files c ON l.file_path = c.file_path AND c.status = 'kept'
),
price_points AS (
  SELECT DISTINCT country_code, model_number, current_price_usd
  FROM processed WHERE current_price_usd IS NOT NULL
)
