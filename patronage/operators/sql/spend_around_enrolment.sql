SELECT b.customer_id, b.join_date,
       COUNT(CASE WHEN s.order_date < b.join_date THEN 1 END) AS units_before,
       COUNT(CASE WHEN s.order_date >= b.join_date THEN 1 END) AS units_after,
       CAST(COALESCE(SUM(CASE WHEN s.order_date < b.join_date THEN m.price END), 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(SUM(CASE WHEN s.order_date >= b.join_date THEN m.price END), 0) AS BIGINT) AS spend_after,
       COUNT(DISTINCT CASE WHEN s.order_date < b.join_date THEN s.order_date END) AS visit_days_before,
       COUNT(DISTINCT CASE WHEN s.order_date >= b.join_date THEN s.order_date END) AS visit_days_after
FROM members b
JOIN purchases s ON s.customer_id = b.customer_id AND s.order_date IS NOT NULL
LEFT JOIN menu m ON m.product_id = s.product_id
WHERE b.join_date IS NOT NULL
GROUP BY b.customer_id, b.join_date
