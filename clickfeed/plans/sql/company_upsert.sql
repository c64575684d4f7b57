-- The line with the largest src_line for each id.
SELECT id, name, website, founded, size, locality, region, country, industry, linkedin_url, src_line
FROM company_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line DESC) = 1
