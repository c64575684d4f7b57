WITH hits AS (
  SELECT DISTINCT ON (hit_id) hit_id, trim(hit_time_gmt, E' \t\n\r\f\v')::BIGINT AS t,
         (len(list_filter(string_split(event_list, ','),
              lambda e: regexp_full_match(trim(e, E' \t\n\r\f\v'), '\+?0*1'))) > 0) IS TRUE AS buys
  FROM hit_log WHERE regexp_full_match(trim(hit_time_gmt, E' \t\n\r\f\v'), '[0-9]+')),
totals AS (SELECT count(*)::HUGEINT AS n, count(*) FILTER (buys)::HUGEINT AS bought FROM hits),
steps AS (
  SELECT 'up' AS direction, hit_id, t, n, 4 * n * buys::INT - 5 * bought AS step FROM hits, totals
  UNION ALL SELECT 'down', hit_id, t, n, 3 * bought - 4 * n * buys::INT FROM hits, totals),
sums AS (SELECT *, sum(step) OVER (PARTITION BY direction ORDER BY t, hit_id) AS total FROM steps),
scores AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY direction ORDER BY t, hit_id)) AS score FROM sums),
runs AS (SELECT *, count(*) FILTER (score = 0) OVER (PARTITION BY direction ORDER BY t, hit_id) AS run FROM scores)
SELECT direction, arg_min(hit_id, (t, hit_id)) AS start_hit, make_timestamp(min(t) * 1000000) AS start_time,
       make_timestamp(arg_min(t, (-score, t, hit_id)) * 1000000) AS peak_time, max(score) / (4 * any_value(n)) AS peak
FROM runs WHERE score > 0 GROUP BY direction, run HAVING max(score) >= 32 * any_value(n)
