-- Dense rank of manufacturers by revenue within each category.
WITH ol AS (
WITH o AS (SELECT DISTINCT order_id, products_product_id, products_product_name, products_category,
                  products_manufacturer, products_sku, products_quantity, products_base_price,
                  products_price, products_taxful_price FROM order_exports
           WHERE products_product_id IS NOT NULL),
s AS (SELECT order_id, len(string_split(products_product_id, ', ')) AS k,
             string_split(products_product_id, ', ') AS a1, string_split(products_product_name, ', ') AS a2,
             string_split(products_category, ', ') AS a3, string_split(products_manufacturer, ', ') AS a4,
             string_split(products_sku, ', ') AS a5, string_split(products_quantity, ', ') AS a6,
             string_split(products_base_price, ', ') AS a7, string_split(products_price, ', ') AS a8,
             string_split(products_taxful_price, ', ') AS a9 FROM o),
l AS (SELECT order_id, k, i, CASE WHEN len(a1) = k THEN a1[i] END AS product_id,
             CASE WHEN len(a2) = k THEN a2[i] END AS product_name,
             CASE WHEN len(a3) = k THEN a3[i] END AS category,
             CASE WHEN len(a4) = k THEN a4[i] END AS manufacturer,
             CASE WHEN len(a5) = k THEN a5[i] END AS sku,
             CASE WHEN len(a6) = k THEN a6[i] END AS q,
             CASE WHEN len(a7) = k THEN a7[i] END AS bp,
             CASE WHEN len(a8) = k THEN a8[i] END AS p,
             CASE WHEN len(a9) = k THEN a9[i] END AS tp
      FROM s, range(1, k + 1) r(i))
SELECT order_id, CAST(i AS INTEGER) AS line_no, product_id, product_name, category, manufacturer, sku,
       TRY_CAST(regexp_extract(q, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity, CASE WHEN regexp_matches(trim(bp), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(bp) AS DECIMAL(12,2)) END AS base_price, CASE WHEN regexp_matches(trim(p), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(p) AS DECIMAL(12,2)) END AS price,
       CASE WHEN regexp_matches(trim(tp), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(tp) AS DECIMAL(12,2)) END AS taxful_price
FROM l
),
t AS (SELECT category, manufacturer, CAST(coalesce(sum(taxful_price), 0) AS DECIMAL(20,2)) AS revenue
      FROM ol WHERE category IS NOT NULL AND manufacturer IS NOT NULL GROUP BY 1, 2)
SELECT category, manufacturer, revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM t
