-- Invoices and cancellation rate per country.
WITH i AS (SELECT InvoiceNo, min(Country) AS Country FROM stock_lines GROUP BY InvoiceNo)
SELECT Country, count(*) AS invoices, count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / count(*) AS cancel_rate
FROM i GROUP BY Country
