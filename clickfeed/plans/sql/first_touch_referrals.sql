-- First outside referrer of each buying visit.
WITH h AS (SELECT DISTINCT * FROM hit_log),
timed AS (
  SELECT *, TRY_CAST(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g') AS BIGINT) AS t,
         list_transform(string_split(event_list, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) AS codes
  FROM h WHERE regexp_matches(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
    AND TRY_CAST(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g') AS BIGINT) <= 253402300799),
flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS opens
  FROM timed WINDOW w AS (PARTITION BY ip, user_agent ORDER BY t, hit_id)),
v AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY ip, user_agent ORDER BY t, hit_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS visit_no
  FROM flagged)
,
d AS (SELECT *, string_split(string_split(referrer, '//')[2], '/')[1] AS dom,
             string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS kw FROM v),
firsts AS (
  SELECT ip, user_agent, visit_no,
         arg_min(dom, (t, hit_id)) FILTER (WHERE referrer IS NOT NULL AND dom IS NOT NULL
                                           AND dom <> 'www.shop.example') AS first_domain,
         arg_min(kw, (t, hit_id)) FILTER (WHERE referrer IS NOT NULL AND dom IS NOT NULL
                                          AND dom <> 'www.shop.example') AS first_search1,
         count(*) FILTER (WHERE coalesce(list_contains(codes, 1), false)) AS purchase_hits
  FROM d GROUP BY ip, user_agent, visit_no)
SELECT * FROM firsts WHERE purchase_hits > 0
