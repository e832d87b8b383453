WITH known AS (
  SELECT s.customer_id, s.order_date, m.product_name
  FROM purchases s JOIN menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_day FROM known GROUP BY customer_id
), lists AS (
  SELECT f.customer_id,
         string_agg(DISTINCT k.product_name, ', ' ORDER BY k.product_name COLLATE "binary") AS first_item
  FROM firsts f JOIN known k ON k.customer_id = f.customer_id AND k.order_date = f.first_day
  GROUP BY f.customer_id
)
SELECT c.customer_id, l.first_item
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) c
LEFT JOIN lists l ON l.customer_id = c.customer_id
