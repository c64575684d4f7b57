-- The six customer columns of every company line.
SELECT country, id, industry, name, locality, region FROM company_records
