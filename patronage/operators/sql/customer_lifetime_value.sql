WITH per AS (
  SELECT s.customer_id, MIN(s.order_date) AS first_day, MAX(s.order_date) AS last_day,
         COUNT(DISTINCT date_trunc('month', s.order_date)) AS active_months,
         CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS spend
  FROM purchases s LEFT JOIN menu m ON m.product_id = s.product_id
  WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
  GROUP BY s.customer_id
), t AS (
  SELECT *, CAST((year(last_day) * 12 + month(last_day)) - (year(first_day) * 12 + month(first_day)) + 1 AS BIGINT) AS tenure_months
  FROM per
), c AS (
  SELECT *, (200 * spend + tenure_months) // (2 * tenure_months) AS cents FROM t
)
SELECT customer_id, CAST(date_trunc('month', first_day) AS DATE) AS first_month,
       CAST(date_trunc('month', last_day) AS DATE) AS last_month, tenure_months, active_months, spend,
       CAST(cents / 100 AS DECIMAL(12,2)) AS avg_monthly_spend,
       CAST(cents * 12 / 100 AS DECIMAL(14,2)) AS projected_yearly_spend
FROM c
