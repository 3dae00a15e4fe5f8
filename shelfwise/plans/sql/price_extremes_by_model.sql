, priced_rows AS (
  SELECT DISTINCT model_number, country_code, current_price_usd FROM processed WHERE current_price_usd IS NOT NULL
), ends AS (
  SELECT model_number, count(DISTINCT country_code) AS markets, min(current_price_usd) AS min_price_usd,
         max(current_price_usd) AS max_price_usd FROM priced_rows GROUP BY 1
)
SELECT e.model_number, e.markets, e.min_price_usd, e.max_price_usd,
  list_sort(list_distinct(list(p.country_code) FILTER (WHERE p.current_price_usd = e.min_price_usd))) AS cheapest_markets,
  list_sort(list_distinct(list(p.country_code) FILTER (WHERE p.current_price_usd = e.max_price_usd))) AS dearest_markets
FROM ends e JOIN priced_rows p USING (model_number)
GROUP BY e.model_number, e.markets, e.min_price_usd, e.max_price_usd
