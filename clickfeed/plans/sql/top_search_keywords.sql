-- The ten keywords behind the most purchase rows, each hit counted once.
WITH rows AS (
  SELECT string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS search1
  FROM (SELECT DISTINCT * FROM hit_log) h, unnest(string_split(product_list, ',')) p(item),
       unnest(string_split(event_list, ',')) e(code)
  WHERE TRY_CAST(regexp_extract(e.code, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) = 1)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, search1) AS INTEGER) AS rank,
       search1, count(*) AS purchase_rows
FROM rows WHERE search1 IS NOT NULL AND search1 <> ''
GROUP BY search1 ORDER BY rank LIMIT 10
