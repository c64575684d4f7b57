WITH hits AS (
  SELECT DISTINCT ON (hit_id) hit_id, ip, user_agent, pagename, trim(hit_time_gmt, E' \t\n\r\f\v')::BIGINT AS t
  FROM browse_hits WHERE regexp_full_match(trim(hit_time_gmt, E' \t\n\r\f\v'), '[0-9]+')),
opened AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip, user_agent ORDER BY t, hit_id) > 1800, true)::INT AS opens FROM hits),
visits AS (SELECT *, sum(opens) OVER (PARTITION BY ip, user_agent ORDER BY t, hit_id) AS visit FROM opened),
steps AS (
  SELECT pagename, lag(pagename) OVER w AS before, lead(pagename) OVER w IS NULL AS leaves
  FROM visits WHERE pagename IS NOT NULL WINDOW w AS (PARTITION BY ip, user_agent, visit ORDER BY t, hit_id)),
moves AS (SELECT before AS from_page, pagename AS to_page FROM steps
          UNION ALL SELECT pagename, NULL FROM steps WHERE leaves)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
