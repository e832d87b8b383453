SELECT 'menu' AS table_name, COUNT(*) AS row_count,
       COUNT(CASE WHEN product_id IS NULL OR product_id IN (SELECT product_id FROM menu GROUP BY 1 HAVING COUNT(*) > 1) THEN 1 END) AS bad_key_rows
FROM menu
UNION ALL
SELECT 'members', COUNT(*),
       COUNT(CASE WHEN customer_id IS NULL OR customer_id IN (SELECT customer_id FROM members GROUP BY 1 HAVING COUNT(*) > 1) THEN 1 END)
FROM members
UNION ALL
SELECT 'plans', COUNT(*),
       COUNT(CASE WHEN plan_id IS NULL OR plan_name IS NULL
                    OR plan_id IN (SELECT plan_id FROM plans GROUP BY 1 HAVING COUNT(*) > 1)
                    OR plan_name IN (SELECT plan_name FROM plans GROUP BY 1 HAVING COUNT(*) > 1) THEN 1 END)
FROM plans
