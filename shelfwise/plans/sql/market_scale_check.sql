, per_market AS (
  SELECT country_code, median(current_price_usd) AS median_price_usd FROM price_points GROUP BY 1
), overall AS (SELECT median(current_price_usd) AS med FROM price_points)
SELECT country_code, median_price_usd, median_price_usd / med AS ratio_to_all,
  (median_price_usd / med > 3 OR median_price_usd / med < 1.0 / 3) AS suspect
FROM per_market, overall
