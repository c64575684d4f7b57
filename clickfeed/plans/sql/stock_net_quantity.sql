-- Units sold, returned and net per stock code.
SELECT StockCode,
       coalesce(sum(Quantity) FILTER (WHERE Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')), 0) AS sold,
       coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS returned, sum(Quantity) AS net
FROM stock_lines GROUP BY StockCode
