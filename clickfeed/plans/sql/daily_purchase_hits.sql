-- Hits, purchase hits and distinct addresses per site-local day.
SELECT CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS hits,
       count(*) FILTER (WHERE coalesce(list_contains(list_transform(string_split(event_list, ','),
                               lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1), false)) AS purchase_hits,
       count(DISTINCT ip) AS visitors
FROM (SELECT DISTINCT * FROM hit_log) h
WHERE try_strptime(date_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
