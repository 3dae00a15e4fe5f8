, per_file AS (
  SELECT market, model_number, file_path, drop_id, received_at,
    bool_or(coalesce(current_local < list_local, false)) AS on_sale
  FROM kept_priced_lines GROUP BY ALL
), seq AS (
  SELECT *, lag(on_sale) OVER (PARTITION BY market, model_number ORDER BY received_at, file_path) AS before
  FROM per_file
)
SELECT market AS country_code, model_number, drop_id, timezone('UTC', received_at) AS received_at
FROM seq WHERE on_sale AND before = false
