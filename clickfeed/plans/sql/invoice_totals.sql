-- Lines, units, value, time, customer and country per invoice.
SELECT InvoiceNo, count(*) AS lines, sum(Quantity) AS units, sum(Quantity * UnitPrice) AS total,
       min(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS invoice_time,
       min(CustomerID) AS CustomerID, min(Country) AS Country
FROM stock_lines GROUP BY InvoiceNo
