-- Every rating as a message at the fixed stamp 2026-05-01 00:00:00; rejected ratings flagged.
SELECT 'rating' AS topic, CustomerId AS key, CustomerId,
       CASE WHEN regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(Rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Rating,
       '2026-05-01 00:00:00' AS Timestamp,
       NOT (coalesce(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '') <> '' AND NOT coalesce(regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), false)) AS accepted
FROM rating_rows
