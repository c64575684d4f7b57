-- Rating rows per company key that matches no company.
SELECT lower(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g')) AS customer_key, count(*) AS rows FROM rating_rows
WHERE lower(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g')) IS NULL OR lower(regexp_replace(CustomerId, '^\s+|\s+$', '', 'g')) NOT IN (SELECT id FROM company_records)
GROUP BY 1
