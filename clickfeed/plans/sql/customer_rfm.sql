-- Recency, frequency and monetary value per known customer.
SELECT CustomerID, max(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS last_purchase,
       CAST(DATE '2026-05-01' - CAST(max(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency, sum(Quantity * UnitPrice) AS monetary
FROM stock_lines WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
GROUP BY CustomerID
