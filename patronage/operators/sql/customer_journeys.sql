WITH raw AS (
  SELECT trim(customer_id, ' ') AS c, trim(plan_id, ' ') AS p, start_date, loaded_at FROM subscription_events
), events AS (
  SELECT CAST(c AS BIGINT) AS customer_id, CAST(p AS BIGINT) AS plan_id, start_date, loaded_at
  FROM raw
  WHERE regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
    AND start_date IS NOT NULL
), ordered AS (
  SELECT e.customer_id, e.start_date, p.plan_name, p.plan_id IS NOT NULL AS known,
         ROW_NUMBER() OVER w AS seq,
         LEAD(e.start_date) OVER w AS next_date,
         LEAD(p.plan_name) OVER w AS next_plan,
         LEAD(p.plan_id IS NOT NULL) OVER w AS next_known
  FROM events e
  LEFT JOIN plans p ON p.plan_id = e.plan_id
  WHERE e.customer_id IN (SELECT customer_id FROM journey_sample)
  WINDOW w AS (PARTITION BY e.customer_id ORDER BY e.start_date, e.plan_id)
)
SELECT customer_id, MIN(start_date) AS start_date,
       string_agg(plan_name, ',' ORDER BY seq) AS plans,
       string_agg(CASE WHEN next_known THEN CAST(next_date - start_date AS VARCHAR) || ' days before ' || next_plan END,
                  ',' ORDER BY seq) AS days_difference
FROM ordered
WHERE known
GROUP BY customer_id
