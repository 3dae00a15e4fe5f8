, kf AS (
  SELECT file_path, drop_id, received_at, replace(replace(file_name, '.csv', ''), 'Shop_', '') AS market,
    lag(file_path) OVER (PARTITION BY replace(replace(file_name, '.csv', ''), 'Shop_', '')
                         ORDER BY received_at, file_path) AS prev_file
  FROM classified_files WHERE status = 'kept'
), rng AS (SELECT DISTINCT file_path, model_number FROM kept_feed_lines)
SELECT kf.market AS country_code, kf.drop_id, timezone('UTC', kf.received_at) AS received_at,
  (SELECT count(*) FROM rng r WHERE r.file_path = kf.file_path) AS models,
  (SELECT count(*) FROM rng r WHERE r.file_path = kf.file_path
     AND NOT EXISTS (SELECT 1 FROM rng q WHERE q.file_path = kf.prev_file AND q.model_number = r.model_number)) AS added,
  (SELECT count(*) FROM rng q WHERE q.file_path = kf.prev_file
     AND NOT EXISTS (SELECT 1 FROM rng r WHERE r.file_path = kf.file_path AND r.model_number = q.model_number)) AS removed
FROM kf
