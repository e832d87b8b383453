WITH raw AS (
  SELECT trim(customer_id, ' ') AS c, trim(plan_id, ' ') AS p, start_date, loaded_at FROM subscription_events
), events AS (
  SELECT CAST(c AS BIGINT) AS customer_id, CAST(p AS BIGINT) AS plan_id, start_date, loaded_at
  FROM raw
  WHERE regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
    AND regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
    AND start_date IS NOT NULL
)
SELECT COUNT(DISTINCT customer_id) AS all_customers FROM events
