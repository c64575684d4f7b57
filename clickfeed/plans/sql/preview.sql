-- The first twenty purchase rows in a total order.
SELECT * FROM (
  SELECT TRY_CAST(regexp_extract(e.code, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS events_types, p.item AS product_attributes,
         string_split(p.item, ';')[4] AS Total_Revenue,
         string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS search1,
         string_split(string_split(referrer, '//')[2], '/')[1] AS domain_name
  FROM hit_log, unnest(string_split(product_list, ',')) p(item),
       unnest(string_split(event_list, ',')) e(code)
  WHERE TRY_CAST(regexp_extract(e.code, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) = 1)
ORDER BY product_attributes NULLS FIRST, Total_Revenue NULLS FIRST, search1 NULLS FIRST,
         domain_name NULLS FIRST
LIMIT 20
