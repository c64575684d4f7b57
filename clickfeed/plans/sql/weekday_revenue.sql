-- Orders and revenue per weekday number.
WITH o AS (SELECT DISTINCT order_id, day_of_week_i, taxful_total_price FROM order_exports)
SELECT day_of_week_i, count(*) AS orders, CAST(sum(CASE WHEN regexp_matches(trim(taxful_total_price), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(taxful_total_price) AS DECIMAL(12,2)) END) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(CASE WHEN regexp_matches(trim(taxful_total_price), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(taxful_total_price) AS DECIMAL(12,2)) END) AS DOUBLE) / count(CASE WHEN regexp_matches(trim(taxful_total_price), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(taxful_total_price) AS DECIMAL(12,2)) END) AS avg_order
FROM o GROUP BY day_of_week_i
