WITH counts AS (
  SELECT product_id, COUNT(*) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
), top AS (
  SELECT product_id, n FROM counts ORDER BY n DESC, product_id ASC LIMIT 1
)
SELECT t.product_id, m.product_name, CAST(t.n AS BIGINT) AS times_was_purchased
FROM top t LEFT JOIN menu m ON m.product_id = t.product_id
