WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_ref
                               ORDER BY loaded_at, channel NULLS FIRST, product_list NULLS FIRST, product_json NULLS FIRST) AS rn
  FROM online_orders
), copies AS (
  SELECT * FROM ranked WHERE rn = 1
), kiosk AS (
  SELECT c.order_ref, trim(t.tok, ' ') AS token
  FROM copies c, unnest(string_split(c.product_list, ',')) t(tok)
  WHERE c.channel = 'kiosk' AND c.product_list IS NOT NULL
), kiosk_units AS (
  SELECT order_ref, TRY_CAST(token AS BIGINT) AS product_id FROM kiosk
  WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL
), app AS (
  SELECT order_ref, CAST(product_json AS JSON) AS j FROM copies
  WHERE channel = 'app' AND product_json IS NOT NULL AND json_valid(product_json)
    AND json_type(CAST(product_json AS JSON)) = 'ARRAY'
), app_units AS (
  SELECT order_ref, TRY_CAST(CAST(json_extract(j, '$[' || i || ']') AS VARCHAR) AS BIGINT) AS product_id
  FROM app, range(0, CAST(json_array_length(j) AS BIGINT)) r(i)
  WHERE json_type(json_extract(j, '$[' || i || ']')) IN ('BIGINT', 'UBIGINT')
), units AS (
  SELECT * FROM kiosk_units UNION ALL SELECT * FROM app_units
)
SELECT customer_id, order_date, product_id, loaded_at, CAST(NULL AS VARCHAR) AS order_ref FROM purchases
UNION ALL
SELECT c.customer_id, c.order_date, u.product_id, c.loaded_at, u.order_ref
FROM units u JOIN copies c ON c.order_ref = u.order_ref
WHERE u.product_id IS NOT NULL
