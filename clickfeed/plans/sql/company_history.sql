WITH lines AS (
  SELECT *, row(name, website, founded, size, locality, region, country, industry, linkedin_url) AS content
  FROM company_records),
compared AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS n FROM lines WINDOW w AS (PARTITION BY id ORDER BY src_line)),
begun AS (SELECT * FROM compared WHERE n = 1 OR content IS DISTINCT FROM before)
SELECT id, (row_number() OVER w)::INT AS version, src_line AS from_line, lead(src_line) OVER w AS to_line,
       CASE WHEN n = 1 THEN [] ELSE list_filter([
         CASE WHEN country IS DISTINCT FROM before[7] THEN 'country' END,
         CASE WHEN founded IS DISTINCT FROM before[3] THEN 'founded' END,
         CASE WHEN industry IS DISTINCT FROM before[8] THEN 'industry' END,
         CASE WHEN linkedin_url IS DISTINCT FROM before[9] THEN 'linkedin_url' END,
         CASE WHEN locality IS DISTINCT FROM before[5] THEN 'locality' END,
         CASE WHEN name IS DISTINCT FROM before[1] THEN 'name' END,
         CASE WHEN region IS DISTINCT FROM before[6] THEN 'region' END,
         CASE WHEN size IS DISTINCT FROM before[4] THEN 'size' END,
         CASE WHEN website IS DISTINCT FROM before[2] THEN 'website' END], lambda c: c IS NOT NULL) END AS changed,
       name, website, founded, size, locality, region, country, industry, linkedin_url
FROM begun WINDOW w AS (PARTITION BY id ORDER BY src_line)
