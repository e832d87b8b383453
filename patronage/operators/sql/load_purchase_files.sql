SELECT customer_id, order_date, product_id, loaded_at
FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
