-- Hits viewing and buying each product name.
WITH h AS (
  SELECT DISTINCT hit_id, event_list, product_list FROM hit_log),
c AS (SELECT hit_id, product_list,
             coalesce(list_contains(list_transform(string_split(event_list, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 2), false) AS v,
             coalesce(list_contains(list_transform(string_split(event_list, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1), false) AS b
      FROM h),
n AS (SELECT DISTINCT hit_id, v, b, string_split(item, ';')[2] AS product
      FROM c, unnest(string_split(product_list, ',')) p(item) WHERE v OR b)
SELECT product, count(*) FILTER (WHERE v) AS views, count(*) FILTER (WHERE b) AS purchases,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN count(*) FILTER (WHERE b) / count(*) FILTER (WHERE v) END AS conversion
FROM n WHERE product IS NOT NULL AND product <> '' GROUP BY product
