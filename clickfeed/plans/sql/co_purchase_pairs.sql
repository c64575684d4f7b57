-- Purchase hits listing each unordered pair of products.
WITH h AS (
  SELECT DISTINCT hit_id, event_list, product_list FROM hit_log),
n AS (SELECT DISTINCT hit_id, string_split(item, ';')[2] AS product
      FROM h, unnest(string_split(product_list, ',')) p(item)
      WHERE coalesce(list_contains(list_transform(string_split(event_list, ','), lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)), 1), false))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS hits
FROM n a JOIN n b ON a.hit_id = b.hit_id AND a.product < b.product
WHERE a.product <> '' AND b.product <> ''
GROUP BY 1, 2
