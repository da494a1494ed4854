WITH p AS (
    SELECT request_id, any_value(symbol) AS symbol, any_value(received_at) AS received_at, any_value(body) AS body
    FROM feed_payloads WHERE endpoint = 'candles' GROUP BY request_id
), j AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), t AS (
    SELECT *, coalesce(doc IS NOT NULL AND json_type(doc, '$.s') = 'VARCHAR'
           AND json_type(doc, '$.t') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.t[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT'), false))), true)
           AND json_type(doc, '$.o') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.o[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true)
           AND json_type(doc, '$.h') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.h[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true)
           AND json_type(doc, '$.l') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.l[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true)
           AND json_type(doc, '$.c') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.c[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true)
           AND json_type(doc, '$.v') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.v[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true), false) AS dec
    FROM j
), u AS (
    SELECT *, dec AND doc->>'$.s' = 'ok' AS ok FROM t
), d AS (
    SELECT request_id, symbol, received_at,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.t[*]'), lambda x: x::BIGINT) END AS t,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.o[*]'), lambda x: x::DOUBLE) END AS o,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.h[*]'), lambda x: x::DOUBLE) END AS h,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.l[*]'), lambda x: x::DOUBLE) END AS l,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.c[*]'), lambda x: x::DOUBLE) END AS c,
       CASE WHEN ok THEN list_transform(json_extract(doc, '$.v[*]'), lambda x: x::DOUBLE) END AS v,
       CASE WHEN body IS NULL THEN 'request_failed' WHEN NOT dec THEN 'malformed' WHEN NOT ok THEN 'no_data' END AS error
    FROM u
)
SELECT * FROM d
