SELECT CAST(date_trunc('month', b.join_date) AS DATE) AS month, COUNT(*) AS new_members,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM purchases s WHERE s.customer_id = b.customer_id
                                 AND s.order_date >= b.join_date
                                 AND date_trunc('month', s.order_date) = date_trunc('month', b.join_date)) THEN 1 END)
         AS buying_members
FROM members b WHERE b.join_date IS NOT NULL GROUP BY 1
