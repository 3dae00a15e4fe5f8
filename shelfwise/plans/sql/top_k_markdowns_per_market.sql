, ranked AS (
  SELECT country_code, model_number, price_usd - current_price_usd AS discount_amount_usd,
    price_usd AS original_price, current_price_usd AS sale_price,
    CAST(dense_rank() OVER (PARTITION BY country_code ORDER BY price_usd - current_price_usd DESC) AS INTEGER) AS rank_in_market
  FROM (SELECT DISTINCT country_code, model_number, price_usd, current_price_usd FROM processed
  WHERE lower(CAST(is_on_sale AS VARCHAR)) IN ('true', '1') AND price_usd IS NOT NULL AND current_price_usd IS NOT NULL)
)
SELECT * FROM ranked WHERE rank_in_market <= 3
