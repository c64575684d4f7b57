-- Purchase hits and distinct buying addresses per country.
SELECT geo_country, count(*) AS purchase_hits, count(DISTINCT ip) AS buyers
FROM (SELECT DISTINCT * FROM hit_log) h
WHERE list_contains(list_transform(string_split(event_list, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1)
GROUP BY geo_country
