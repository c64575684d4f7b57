-- Purchase rows and revenue per domain_name, each hit counted once.
WITH rows AS (
  SELECT string_split(p.item, ';')[4] AS Total_Revenue,
         string_split(string_split_regex(referrer, '[pqk]=')[2], '&')[1] AS search1,
         string_split(string_split(referrer, '//')[2], '/')[1] AS domain_name
  FROM (SELECT DISTINCT * FROM hit_log) h, unnest(string_split(product_list, ',')) p(item),
       unnest(string_split(event_list, ',')) e(code)
  WHERE TRY_CAST(regexp_extract(e.code, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) = 1)
SELECT domain_name, count(*) AS purchase_rows,
       CAST(sum(CASE WHEN regexp_matches(trim(Total_Revenue), '^[0-9]+(\.[0-9]{0,2})?$')
                     THEN CAST(trim(Total_Revenue) AS DECIMAL(20,2)) END) AS DECIMAL(20,2)) AS revenue
FROM rows GROUP BY domain_name
