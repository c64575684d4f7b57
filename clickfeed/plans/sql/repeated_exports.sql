-- Orders exported more than once.
SELECT order_id, count(*) AS copies FROM order_exports GROUP BY order_id HAVING count(*) > 1
