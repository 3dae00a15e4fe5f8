, m AS (
  SELECT country_code, model_number, min(current_price_usd) AS m FROM processed
  WHERE current_price_usd IS NOT NULL GROUP BY 1, 2
), paired AS (
  SELECT a.m AS ma, b.m AS mb FROM m a JOIN m b ON a.model_number = b.model_number
  WHERE a.country_code = 'GB' AND b.country_code = 'FR'
)
SELECT count(*) AS shared_models, avg(ma - mb) AS mean_gap_usd, count(*) FILTER (WHERE ma > mb) AS a_dearer,
  count(*) FILTER (WHERE mb > ma) AS b_dearer, count(*) FILTER (WHERE ma = mb) AS equal_price FROM paired
