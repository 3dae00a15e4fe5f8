SELECT product_name, model_number, price_local, sale_price_local, country_code, is_on_sale,
  discount_percent, exchange_rate_to_usd, price_usd, current_price_usd, size_label
FROM processed
