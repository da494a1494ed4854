WITH p AS (
    SELECT request_id, any_value(symbol) AS symbol, any_value(received_at) AS received_at, any_value(body) AS body
    FROM feed_payloads WHERE endpoint = 'quote' GROUP BY request_id
), j AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), t AS (
    SELECT *, coalesce(doc IS NOT NULL
           AND json_type(doc, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.d') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.dp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(doc, '$.pc') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS ok
    FROM j
)
SELECT request_id, symbol, received_at,
       CASE WHEN ok THEN (doc->>'$.c')::DOUBLE END AS c,
       CASE WHEN ok THEN (doc->>'$.d')::DOUBLE END AS d,
       CASE WHEN ok THEN (doc->>'$.dp')::DOUBLE END AS dp,
       CASE WHEN ok THEN (doc->>'$.h')::DOUBLE END AS h,
       CASE WHEN ok THEN (doc->>'$.l')::DOUBLE END AS l,
       CASE WHEN ok THEN (doc->>'$.o')::DOUBLE END AS o,
       CASE WHEN ok THEN (doc->>'$.pc')::DOUBLE END AS pc,
       CASE WHEN body IS NULL THEN 'request_failed' WHEN NOT ok THEN 'malformed' END AS error
FROM t
