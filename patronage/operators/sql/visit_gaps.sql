WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
  SELECT customer_id, order_date, order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM days
)
SELECT customer_id, COUNT(*) AS visit_days,
       CAST(((20 * (MAX(order_date) - MIN(order_date)) + (COUNT(*) - 1)) // (2 * (COUNT(*) - 1))) / 10.0 AS DECIMAL(10,1))
         AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING COUNT(*) >= 2
