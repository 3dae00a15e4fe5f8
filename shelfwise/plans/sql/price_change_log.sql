, per_file AS (
  SELECT market, model_number, file_path, drop_id, received_at, min(current_local) AS p
  FROM kept_priced_lines WHERE current_local IS NOT NULL GROUP BY ALL
), seq AS (
  SELECT *, lag(p) OVER (PARTITION BY market, model_number ORDER BY received_at, file_path) AS old FROM per_file
)
SELECT market AS country_code, model_number, drop_id, timezone('UTC', received_at) AS received_at,
  old AS old_price_local, p AS new_price_local, CASE WHEN old <> 0 THEN (p - old) / old * 100.0 END AS change_pct
FROM seq WHERE old IS NOT NULL AND p <> old
