-- Listings with more than one distinct sale price.
SELECT uniq_id, count(*) AS crawls, count(DISTINCT sale_price) AS prices, min(sale_price) AS min_sale,
       max(sale_price) AS max_sale
FROM product_listings GROUP BY uniq_id HAVING count(DISTINCT sale_price) > 1
