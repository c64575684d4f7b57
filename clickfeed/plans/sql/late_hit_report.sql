-- Hits more than an hour behind the newest earlier event time.
WITH h AS (SELECT DISTINCT * FROM hit_log),
timed AS (
  SELECT hit_id, TRY_CAST(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g') AS BIGINT) AS t
  FROM h WHERE regexp_matches(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
    AND TRY_CAST(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g') AS BIGINT) <= 253402300799),
p AS (SELECT hit_id, t, max(t) OVER (ORDER BY hit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM timed)
SELECT hit_id, make_timestamp(t * 1000000) AS event_time, make_timestamp(pm * 1000000) AS prior_max,
       pm - t AS lateness_s
FROM p WHERE pm - t > 3600
