SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS VARCHAR) || ' days' AS number_of_days
FROM purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
