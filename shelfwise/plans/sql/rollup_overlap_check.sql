, rollups AS (SELECT file_path, drop_id FROM delivered WHERE lower(file_name) LIKE '%global%'),
markets AS (SELECT file_path, drop_id FROM delivered WHERE lower(file_name) NOT LIKE '%global%'),
r AS (SELECT l.*, ro.drop_id AS d FROM listings l JOIN rollups ro USING (file_path)),
m AS (SELECT l.*, mk.drop_id AS d FROM listings l JOIN markets mk USING (file_path)),
scored AS (
  SELECT r.file_path, EXISTS (SELECT 1 FROM m WHERE m.d = r.d AND m.product_id IS NOT DISTINCT FROM r.product_id AND m.product_name IS NOT DISTINCT FROM r.product_name AND m.model_number IS NOT DISTINCT FROM r.model_number AND m.price_local IS NOT DISTINCT FROM r.price_local AND m.sale_price_local IS NOT DISTINCT FROM r.sale_price_local AND m.size_label IS NOT DISTINCT FROM r.size_label AND m.color IS NOT DISTINCT FROM r.color AND m.category IS NOT DISTINCT FROM r.category AND m.gtin IS NOT DISTINCT FROM r.gtin AND m.rating IS NOT DISTINCT FROM r.rating AND m.review_count IS NOT DISTINCT FROM r.review_count AND m.product_url IS NOT DISTINCT FROM r.product_url AND m.description IS NOT DISTINCT FROM r.description AND m.captured_at IS NOT DISTINCT FROM r.captured_at AND m.gender IS NOT DISTINCT FROM r.gender) AS hit FROM r
)
SELECT ro.file_path, count(s.file_path) AS lines, count(*) FILTER (WHERE s.hit) AS matching_lines,
  count(s.file_path) - count(*) FILTER (WHERE s.hit) AS unmatched_lines
FROM rollups ro LEFT JOIN scored s USING (file_path) GROUP BY ro.file_path
