WITH counts AS (
  SELECT customer_id, product_id, COUNT(*) AS n
  FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY customer_id, product_id
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY n DESC) AS r FROM counts
)
SELECT r.customer_id,
       string_agg(m.product_name, ', ' ORDER BY r.product_id) AS product_name,
       CAST(MAX(r.n) AS BIGINT) AS product_count
FROM ranked r JOIN menu m ON m.product_id = r.product_id
WHERE r.r = 1
GROUP BY r.customer_id
