SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, COUNT(*) AS rows,
       COUNT(order_date) AS dated_rows,
       COUNT(CASE WHEN order_date <= CAST(timezone('UTC', loaded_at) AS DATE) - 1 THEN 1 END) AS late_rows,
       CAST(MAX(CAST(timezone('UTC', loaded_at) AS DATE) - order_date) AS INTEGER) AS max_lateness_days
FROM purchases GROUP BY 1
