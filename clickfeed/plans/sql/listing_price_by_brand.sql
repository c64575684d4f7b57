-- Listing count and price range per brand over the latest crawls.
WITH l AS (SELECT * FROM product_listings
           QUALIFY row_number() OVER (PARTITION BY uniq_id
               ORDER BY try_strptime(crawl_timestamp, '%Y-%m-%d %H:%M:%S %z') DESC NULLS LAST,
                        sale_price DESC NULLS LAST) = 1)
SELECT lower(trim(brand)) AS brand, count(*) AS listings, avg(list_price) AS avg_list_price,
       min(sale_price) AS min_sale, max(sale_price) AS max_sale
FROM l GROUP BY 1
