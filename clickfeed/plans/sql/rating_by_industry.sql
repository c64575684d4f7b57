-- Valid ratings, companies and average rating per industry.
WITH r AS (SELECT lower(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g')) AS id, CASE WHEN regexp_matches(regexp_replace(Rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND TRY_CAST(regexp_replace(Rating, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN 1 AND 5 THEN TRY_CAST(regexp_replace(Rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM rating_rows),
c AS (SELECT id, industry FROM company_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line DESC) = 1)
SELECT c.industry, count(*) AS ratings, count(DISTINCT c.id) AS companies, avg(v) AS avg_rating
FROM r JOIN c ON r.id = c.id WHERE v IS NOT NULL GROUP BY c.industry
