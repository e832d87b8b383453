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
), t AS (
  SELECT (SELECT COUNT(DISTINCT customer_id) FROM history WHERE plan_name = 'trial' AND next_plan = 'churn') AS n,
         (SELECT COUNT(DISTINCT customer_id) FROM events) AS d
)
SELECT n AS customer_number,
       CASE WHEN d > 0 THEN CAST((200 * n + d) // (2 * d) AS VARCHAR) || '%' END AS customer_percentage
FROM t
