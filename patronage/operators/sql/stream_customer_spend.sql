SELECT s.customer_id, COUNT(*) AS units, CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS spend,
       MAX(s.loaded_at) AS last_loaded_at
FROM purchases s JOIN menu m ON m.product_id = s.product_id
WHERE s.customer_id IS NOT NULL
GROUP BY s.customer_id
