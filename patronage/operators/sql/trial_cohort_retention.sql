WITH raw AS (
  SELECT trim(customer_id, ' ') AS c, trim(plan_id, ' ') AS p, start_date, loaded_at FROM subscription_events
), events AS (
  SELECT CAST(c AS BIGINT) AS customer_id, CAST(p AS BIGINT) AS plan_id, start_date, loaded_at
  FROM raw
  WHERE regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
    AND start_date IS NOT NULL
), history AS (
  SELECT e.customer_id, e.plan_id, p.plan_name, e.start_date,
         LEAD(p.plan_name) OVER w AS next_plan,
         LEAD(e.start_date) OVER w AS next_date,
         MIN(e.start_date) OVER (PARTITION BY e.customer_id) AS first_date,
         LAG(p.plan_name) OVER w AS past_plan,
         LAG(e.start_date) OVER w AS past_date
  FROM events e JOIN plans p ON p.plan_id = e.plan_id
  WINDOW w AS (PARTITION BY e.customer_id ORDER BY e.start_date, e.plan_id)
), customers AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month FROM history
), sizes AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM customers GROUP BY cohort_month
), checks AS (
  SELECT s.cohort_month, CAST(k AS INTEGER) AS months_since, s.cohort_size,
         CAST(last_day(s.cohort_month + to_months(CAST(k AS INTEGER))) AS DATE) AS check_day
  FROM sizes s, range(0, 13) r(k)
  WHERE last_day(s.cohort_month + to_months(CAST(k AS INTEGER))) <= DATE '2021-12-31'
)
SELECT c.cohort_month, c.months_since, c.cohort_size,
       COUNT(CASE WHEN h.plan_name IN ('basic monthly', 'pro monthly', 'pro annual') THEN 1 END) AS paying_customers,
       COUNT(CASE WHEN h.plan_name = 'churn' THEN 1 END) AS churned_customers
FROM checks c
LEFT JOIN customers cu ON cu.cohort_month = c.cohort_month
LEFT JOIN history h ON h.customer_id = cu.customer_id AND h.start_date <= c.check_day
                    AND (h.next_date IS NULL OR h.next_date > c.check_day)
GROUP BY c.cohort_month, c.months_since, c.cohort_size
