SELECT country_code, model_number, is_on_sale, discount_percent, price_usd, current_price_usd
FROM processed
ORDER BY country_code NULLS FIRST, model_number NULLS FIRST, is_on_sale NULLS FIRST, discount_percent NULLS FIRST,
  price_usd NULLS FIRST, current_price_usd NULLS FIRST
LIMIT 10
