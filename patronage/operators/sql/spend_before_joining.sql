WITH totals AS (
  SELECT s.customer_id, COUNT(*) AS items, SUM(m.price) AS spending
  FROM purchases s
  JOIN menu m ON m.product_id = s.product_id
  JOIN members b ON b.customer_id = s.customer_id
  WHERE b.join_date IS NOT NULL AND s.order_date < b.join_date
  GROUP BY s.customer_id
)
SELECT c.customer_id,
       COALESCE(CAST(t.items AS VARCHAR), 'not member') AS total_items,
       COALESCE(CAST(CAST(t.spending AS BIGINT) AS VARCHAR), 'not member') AS total_spending
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) c
LEFT JOIN totals t ON t.customer_id = c.customer_id
