-- Addresses with more than 1% of all distinct hits.
WITH h AS (SELECT DISTINCT * FROM hit_log),
     n AS (SELECT count(*) AS total FROM h)
SELECT ip, count(*) AS hits, count(*) / any_value(n.total) AS share,
       count(*) FILTER (WHERE coalesce(list_contains(list_transform(string_split(event_list, ','),
                               lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1), false)) AS purchase_hits,
       count(DISTINCT user_agent) AS agents
FROM h, n WHERE ip IS NOT NULL
GROUP BY ip HAVING count(*) > 0.01 * any_value(n.total)
