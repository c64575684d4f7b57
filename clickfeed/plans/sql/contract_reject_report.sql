-- Rejected raw Rating texts with rows and distinct customers.
SELECT Rating AS raw_rating, count(*) AS rows, count(DISTINCT CustomerId) AS customers
FROM rating_rows WHERE coalesce(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '') <> '' AND NOT coalesce(regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), false)
GROUP BY Rating
