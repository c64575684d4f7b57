-- Stock lines per stock code and description.
SELECT StockCode, Description, count(*) AS count FROM stock_lines
WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY 1, 2
