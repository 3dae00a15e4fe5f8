, categories AS (
  SELECT model_number, category, row_number() OVER (PARTITION BY model_number ORDER BY count(*) DESC, category) AS place
  FROM kept_feed_lines WHERE category IS NOT NULL GROUP BY model_number, category
), sold AS (
  SELECT s.country_code, coalesce(c.category, 'Unknown') AS category, CAST(date_trunc('month', s.sold_on) AS DATE) AS month,
    s.units_sold, s.revenue_local / r.units_per_usd AS usd
  FROM unit_sales s ASOF LEFT JOIN fx_rates_daily r ON s.country_code = r.country_code AND s.sold_on >= r.rate_date
  LEFT JOIN categories c ON s.model_number = c.model_number AND c.place = 1
)
SELECT country_code, category, month, CAST(sum(units_sold) AS BIGINT) AS units_sold, round(sum(usd), 2) AS revenue_usd,
  count(*) FILTER (usd IS NULL) AS unconverted_rows
FROM sold GROUP BY CUBE (country_code, category, month)
