-- Hits, purchase hits and conversion per search keyword, each hit once.
WITH h AS (
  SELECT string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS search1,
         coalesce(list_contains(list_transform(string_split(event_list, ','),
             lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1), false) AS bought
  FROM (SELECT DISTINCT * FROM hit_log))
SELECT search1, count(*) AS hits, count(*) FILTER (WHERE bought) AS purchase_hits,
       count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM h WHERE search1 IS NOT NULL AND search1 <> '' GROUP BY search1
