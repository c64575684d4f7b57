-- The domain rule on each distinct non-null referrer.
SELECT DISTINCT referrer,
       string_split(string_split(referrer, '//')[2], '/')[1] AS domain_name
FROM hit_log WHERE referrer IS NOT NULL
