SELECT market AS country_code, price_local AS raw_price_text, count(*) AS lines
FROM kept_priced_lines WHERE pn IS NULL GROUP BY 1, 2
