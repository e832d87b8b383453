WITH raw AS (
  SELECT trim(customer_id, ' ') AS c, trim(plan_id, ' ') AS p, start_date, loaded_at FROM subscription_events
), events AS (
  SELECT CAST(c AS BIGINT) AS customer_id, CAST(p AS BIGINT) AS plan_id, start_date, loaded_at
  FROM raw
  WHERE regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
    AND start_date IS NOT NULL
), t AS (
  SELECT COUNT(DISTINCT CASE WHEN p.plan_name = 'churn' THEN e.customer_id END) AS churned,
         COUNT(CASE WHEN p.plan_name = 'churn' THEN 1 END) AS churn_events,
         COUNT(DISTINCT e.customer_id) AS customers
  FROM events e LEFT JOIN plans p ON p.plan_id = e.plan_id
)
SELECT churned AS churned_customer_count,
       CAST(CASE WHEN customers > 0 THEN ((2000 * churn_events + customers) // (2 * customers)) / 10.0 END AS DECIMAL(10,1))
         AS churned_customer_percentage
FROM t
