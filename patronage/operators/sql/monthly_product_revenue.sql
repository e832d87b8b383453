SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, s.product_id, m.product_name,
       COUNT(*) AS units, CAST(COUNT(*) * m.price AS BIGINT) AS revenue
FROM purchases s JOIN menu m ON m.product_id = s.product_id
WHERE s.order_date IS NOT NULL
GROUP BY 1, s.product_id, m.product_name, m.price
