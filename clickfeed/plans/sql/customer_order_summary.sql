-- Orders, first and last order time and spend per customer.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, taxful_total_price FROM order_exports)
SELECT customer_id, count(*) AS orders,
       min(try_strptime(order_date, '%Y-%m-%dT%H:%M:%S+00:00')) AS first_order,
       max(try_strptime(order_date, '%Y-%m-%dT%H:%M:%S+00:00')) AS last_order,
       CAST(sum(CASE WHEN regexp_matches(trim(taxful_total_price), '^[0-9]+(\.[0-9]+)?$') THEN CAST(trim(taxful_total_price) AS DECIMAL(12,2)) END) AS DECIMAL(20,2)) AS revenue
FROM o GROUP BY customer_id
