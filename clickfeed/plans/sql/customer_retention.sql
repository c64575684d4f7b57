WITH orders AS (
  SELECT DISTINCT customer_id, date_trunc('week', try_strptime(order_date, '%Y-%m-%dT%H:%M:%S+00:00'))::DATE AS week
  FROM order_exports WHERE customer_id IS NOT NULL),
valid AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM orders WHERE week IS NOT NULL),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM valid GROUP BY cohort_week)
SELECT cohort_week, (datediff('day', cohort_week, week) // 7)::INT AS weeks_later, cohort_size,
       count(*) AS customers, count(*) / cohort_size AS retention
FROM valid JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
