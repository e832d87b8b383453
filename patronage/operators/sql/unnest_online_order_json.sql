WITH arrays AS (
  SELECT order_ref, CAST(product_json AS JSON) AS j
  FROM online_orders
  WHERE product_json IS NOT NULL AND json_valid(product_json) AND json_type(CAST(product_json AS JSON)) = 'ARRAY'
), elems AS (
  SELECT order_ref, CAST(i + 1 AS INTEGER) AS position, json_extract(j, '$[' || i || ']') AS e
  FROM arrays, range(0, CAST(json_array_length(j) AS BIGINT)) r(i)
)
SELECT order_ref, position,
       CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(e AS VARCHAR) AS BIGINT) END AS product_id
FROM elems
