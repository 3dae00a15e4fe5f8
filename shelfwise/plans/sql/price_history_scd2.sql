, ordered AS (
  SELECT market, model_number, size_label, price_local, sale_price_local, received_at, captured_ts, file_path, line_no,
    lag(price_local) OVER w AS pp, lag(sale_price_local) OVER w AS ps, row_number() OVER w AS rn
  FROM kept_feed_lines
  WINDOW w AS (PARTITION BY market, model_number, size_label ORDER BY received_at, captured_ts NULLS FIRST, file_path, line_no)
), starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR pp IS DISTINCT FROM price_local OR ps IS DISTINCT FROM sale_price_local
), versions AS (
  SELECT *, lead(received_at) OVER (PARTITION BY market, model_number, size_label ORDER BY received_at, captured_ts NULLS FIRST, file_path, line_no) AS nxt FROM starts
)
SELECT market AS country_code, model_number, size_label, price_local, sale_price_local,
  timezone('UTC', received_at) AS valid_from, timezone('UTC', nxt) AS valid_to, nxt IS NULL AS is_current
FROM versions
