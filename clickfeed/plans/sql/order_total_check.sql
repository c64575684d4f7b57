-- Orders whose stated total is missing or differs from the sum of the lines.
WITH o AS (SELECT DISTINCT order_id, taxful_total_price, products_taxful_price FROM order_exports),
c AS (SELECT order_id, CASE WHEN regexp_matches(trim(taxful_total_price), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(taxful_total_price) AS DECIMAL(12,2)) END AS stated_total,
             CASE WHEN len(list_filter(list_transform(string_split(products_taxful_price, ', '),
                                                       lambda x: CASE WHEN regexp_matches(trim(x), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(x) AS DECIMAL(12,2)) END), lambda x: x IS NULL)) = 0
                  THEN CAST(list_sum(list_transform(string_split(products_taxful_price, ', '), lambda x: CASE WHEN regexp_matches(trim(x), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(x) AS DECIMAL(12,2)) END)) AS DECIMAL(12,2))
             END AS line_total
      FROM o)
SELECT order_id, stated_total, line_total,
       CASE WHEN stated_total IS NULL THEN 'missing_total' ELSE 'mismatch' END AS issue
FROM c WHERE stated_total IS NULL OR stated_total IS DISTINCT FROM line_total
