-- The keyword rule on each distinct non-null referrer.
SELECT DISTINCT referrer,
       string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS search1
FROM hit_log WHERE referrer IS NOT NULL
