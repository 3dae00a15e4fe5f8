, outlet AS (
  SELECT country_code, model_number, outlet_id, sum(units_sold) AS units,
    last(stock_units ORDER BY sold_on, sale_id) FILTER (stock_units IS NOT NULL) AS stock
  FROM unit_sales GROUP BY ALL
), model AS (
  SELECT country_code, model_number, CAST(sum(units) AS BIGINT) AS units_sold, CAST(sum(stock) AS BIGINT) AS closing_stock FROM outlet GROUP BY ALL
)
SELECT *, CASE WHEN units_sold + closing_stock > 0 THEN units_sold * 100 / (units_sold + closing_stock) END AS sell_through_percent FROM model
