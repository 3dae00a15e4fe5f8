, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, model_number, size_label
                               ORDER BY received_at DESC, captured_ts DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
  FROM kept_feed_lines
)
SELECT market AS country_code, model_number, size_label, price_local, sale_price_local,
  timezone('UTC', captured_ts) AS captured_at, drop_id
FROM ranked WHERE rn = 1
