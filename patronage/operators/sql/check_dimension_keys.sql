SELECT 'menu' AS table_name, 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM menu GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'members', 'customer_id', customer_id, COUNT(*) FROM members GROUP BY customer_id
HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'plans', 'plan_id', CAST(plan_id AS VARCHAR), COUNT(*) FROM plans GROUP BY plan_id
HAVING plan_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'plans', 'plan_name', plan_name, COUNT(*) FROM plans GROUP BY plan_name
HAVING plan_name IS NULL OR COUNT(*) > 1
