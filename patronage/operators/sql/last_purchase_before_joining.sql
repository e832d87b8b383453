WITH qualifying AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM purchases s
  JOIN menu m ON m.product_id = s.product_id
  JOIN members b ON b.customer_id = s.customer_id
  WHERE b.join_date IS NOT NULL AND s.order_date < b.join_date
), lasts AS (
  SELECT customer_id, MAX(order_date) AS last_day FROM qualifying GROUP BY customer_id
), lists AS (
  SELECT q.customer_id,
         string_agg(DISTINCT q.product_name, ', ' ORDER BY q.product_name COLLATE "binary") AS last_product
  FROM qualifying q JOIN lasts l ON l.customer_id = q.customer_id AND l.last_day = q.order_date
  GROUP BY q.customer_id
)
SELECT c.customer_id, COALESCE(l.last_product, 'not member') AS last_product
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) c
LEFT JOIN lists l ON l.customer_id = c.customer_id
