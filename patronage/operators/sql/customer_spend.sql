SELECT s.customer_id, '$' || CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases s JOIN menu m ON s.product_id = m.product_id
WHERE s.customer_id IS NOT NULL
GROUP BY s.customer_id
