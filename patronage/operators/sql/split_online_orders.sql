WITH parts AS (
  SELECT order_ref, string_split(product_list, ',') AS toks FROM online_orders WHERE product_list IS NOT NULL
), tokens AS (
  SELECT order_ref, CAST(i AS INTEGER) AS position, trim(toks[i], ' ') AS token
  FROM parts, range(1, len(toks) + 1) r(i)
)
SELECT order_ref, position, token,
       CASE WHEN regexp_full_match(token, '[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS product_id
FROM tokens
WHERE token <> ''
