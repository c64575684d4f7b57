-- Stock codes with more than one distinct description.
SELECT StockCode, count(DISTINCT Description) AS descriptions,
       count(DISTINCT upper(trim(Description))) AS normalized_descriptions, count(*) AS lines
FROM stock_lines GROUP BY StockCode HAVING count(DISTINCT Description) > 1
