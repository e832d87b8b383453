WITH qualifying AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM purchases s
  JOIN menu m ON m.product_id = s.product_id
  JOIN members b ON b.customer_id = s.customer_id
  WHERE b.join_date IS NOT NULL AND s.order_date >= b.join_date
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_day FROM qualifying GROUP BY customer_id
), picked AS (
  SELECT q.customer_id, COALESCE(q.product_name, 'not member') AS first_product
  FROM qualifying q JOIN firsts f ON f.customer_id = q.customer_id AND f.first_day = q.order_date
)
SELECT c.customer_id, COALESCE(p.first_product, 'not member') AS first_product
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) c
LEFT JOIN picked p ON p.customer_id = c.customer_id
