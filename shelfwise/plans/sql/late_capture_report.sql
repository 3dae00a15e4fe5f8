SELECT file_path, count(*) AS lines,
  max(epoch_us(file_received_at) - epoch_us(captured_at)) / 3600000000.0 AS max_lag_hours,
  count(*) FILTER (WHERE epoch_us(file_received_at) - epoch_us(captured_at) > 7 * 86400000000) AS stale_lines
FROM kept_raw_lines WHERE captured_at IS NOT NULL GROUP BY 1
