-- Daily cart visits and those that never purchased.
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
per AS (SELECT min(t) AS start_t,
               bool_or(coalesce(list_contains(codes, 12), false)) AS cart,
               bool_or(coalesce(list_contains(codes, 1), false)) AS bought
        FROM v GROUP BY ip, user_agent, visit_no)
SELECT CAST(make_timestamp(start_t * 1000000) AS DATE) AS day, count(*) AS cart_visits,
       count(*) FILTER (WHERE NOT bought) AS abandoned,
       count(*) FILTER (WHERE NOT bought) / count(*) AS rate
FROM per WHERE cart GROUP BY 1
