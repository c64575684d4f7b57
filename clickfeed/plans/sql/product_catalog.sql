-- Distinct renamed catalogue rows without nulls.
SELECT DISTINCT uniq_id AS ProdID, product_name AS ProdName, list_price AS Price, brand AS Brand,
       category AS Category
FROM product_listings
WHERE uniq_id IS NOT NULL AND product_name IS NOT NULL AND list_price IS NOT NULL
  AND brand IS NOT NULL AND category IS NOT NULL
