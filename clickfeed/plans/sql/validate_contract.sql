-- Each rating row with its violations.
SELECT CustomerId, Rating,
       NOT (coalesce(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '') <> '' AND NOT coalesce(regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), false)) AS valid,
       CASE WHEN coalesce(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '') <> '' AND NOT coalesce(regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), false)
            THEN ['Rating'] ELSE CAST([] AS VARCHAR[]) END AS violations
FROM rating_rows
