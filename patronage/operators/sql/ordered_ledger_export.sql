WITH ledger AS (
  SELECT s.customer_id, s.order_date, m.product_name, m.price,
         CASE WHEN b.join_date IS NOT NULL AND s.order_date IS NOT NULL AND s.order_date >= b.join_date
              THEN 'Y' ELSE 'N' END AS member
  FROM purchases s
  LEFT JOIN menu m ON m.product_id = s.product_id
  LEFT JOIN members b ON b.customer_id = s.customer_id
)
SELECT *, ROW_NUMBER() OVER (ORDER BY customer_id COLLATE "binary" NULLS FIRST, order_date NULLS FIRST,
                                      product_name COLLATE "binary" NULLS FIRST, price NULLS FIRST,
                                      member NULLS FIRST) AS row_position
FROM ledger
