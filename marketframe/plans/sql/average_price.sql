WITH p AS (
    SELECT request_id, any_value(endpoint) AS endpoint, any_value(symbol) AS symbol,
           any_value(requested_at) AS requested_at, any_value(received_at) AS received_at, any_value(body) AS body
    FROM feed_payloads  GROUP BY request_id
), j AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), i AS (
    SELECT *, json_type(doc, '$."Time Series (1min)"') AS ts_type,
           CASE WHEN json_type(doc, '$."Time Series (1min)"') = 'OBJECT' THEN coalesce(list_bool_and(list_transform(json_extract(doc, '$."Time Series (1min)".*'), lambda x: coalesce(json_type(x, '$.open') = 'VARCHAR' AND json_type(x, '$.high') = 'VARCHAR' AND json_type(x, '$.low') = 'VARCHAR' AND json_type(x, '$.close') = 'VARCHAR' AND json_type(x, '$.volume') = 'VARCHAR', false))), true) END AS ts_ok,
           CASE WHEN json_type(doc, 'Information') = 'VARCHAR' THEN doc->>'$.Information' END AS info
    FROM j WHERE endpoint = 'intraday'
), id AS (
    SELECT *, CASE WHEN body IS NULL THEN 'request_failed'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN ts_type IS NOT NULL AND NOT coalesce(ts_ok, false) THEN 'malformed'
                   WHEN ts_type IS NOT NULL AND json_array_length(json_keys(doc, '$."Time Series (1min)"')::JSON) = 0 THEN 'no_data'
                   WHEN ts_type IS NOT NULL THEN NULL
                   WHEN info IS NOT NULL THEN 'provider_message'
                   ELSE 'no_data' END AS derr
    FROM i
), ip AS (
    SELECT *, CASE WHEN derr IS NULL THEN json_extract(doc, '$."Time Series (1min)"')::MAP(VARCHAR, STRUCT(open VARCHAR, high VARCHAR, low VARCHAR, close VARCHAR, volume VARCHAR)) END AS series FROM id
), intraday AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at,
           CASE WHEN derr IS NULL THEN CASE WHEN regexp_full_match(map_extract_value(series, list_max(map_keys(series))).close, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(map_extract_value(series, list_max(map_keys(series))).close AS DOUBLE) END END AS price,
           derr
    FROM ip
), quotes AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at,
           CASE WHEN coalesce(doc IS NOT NULL AND json_type(doc, '$.c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.d') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.dp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.l') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.o') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(doc, '$.pc') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN (doc->>'$.c')::DOUBLE END AS price,
           CASE WHEN body IS NULL THEN 'request_failed' ELSE 'malformed' END AS derr
    FROM j WHERE endpoint = 'quote'
), cd AS (
    SELECT *, coalesce(doc IS NOT NULL AND json_type(doc, '$.s') = 'VARCHAR' AND json_type(doc, '$.t') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.t[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT'), false))), true) AND json_type(doc, '$.o') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.o[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true) AND json_type(doc, '$.h') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.h[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true) AND json_type(doc, '$.l') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.l[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true) AND json_type(doc, '$.c') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.c[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true) AND json_type(doc, '$.v') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.v[*]'), lambda x: coalesce(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true), false) AS dec FROM j WHERE endpoint = 'candles'
), cv AS (
    SELECT *, CASE WHEN dec AND doc->>'$.s' = 'ok' THEN list_transform(json_extract(doc, '$.t[*]'), lambda x: x::BIGINT) END AS t,
              CASE WHEN dec AND doc->>'$.s' = 'ok' THEN list_transform(json_extract(doc, '$.c[*]'), lambda x: x::DOUBLE) END AS c
    FROM cd
), candles AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at,
           CASE WHEN least(len(t), len(c)) > 0
                THEN list_max(list_transform(range(1, least(len(t), len(c)) + 1), lambda k: {'t': t[k], 'c': c[k]})).c END AS price,
           CASE WHEN body IS NULL THEN 'request_failed' WHEN NOT dec THEN 'malformed' ELSE 'no_data' END AS derr
    FROM cv
), lists AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at,
           CASE WHEN coalesce(json_type(doc, '$.quoteResponse.result') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.quoteResponse.result[*]'), lambda x: coalesce(json_type(x, '$.symbol') = 'VARCHAR' AND json_type(x, '$.regularMarketPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true), false) AND json_array_length(doc, '$.quoteResponse.result') > 0
                THEN (doc->>'$.quoteResponse.result[0].regularMarketPrice')::DOUBLE END AS price,
           CASE WHEN body IS NULL THEN 'request_failed' WHEN NOT coalesce(json_type(doc, '$.quoteResponse.result') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.quoteResponse.result[*]'), lambda x: coalesce(json_type(x, '$.symbol') = 'VARCHAR' AND json_type(x, '$.regularMarketPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true), false) THEN 'malformed' ELSE 'no_data' END AS derr
    FROM j WHERE endpoint = 'quote_list'
), other AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at, NULL::DOUBLE AS price, 'malformed' AS derr
    FROM j WHERE endpoint IS NULL OR endpoint NOT IN ('quote', 'candles', 'intraday', 'quote_list')
), decoded AS (
    SELECT request_id, endpoint, symbol, requested_at, received_at, price,
           CASE WHEN price IS NOT NULL THEN NULL WHEN endpoint = 'intraday' THEN coalesce(derr, 'malformed') ELSE derr END AS error
    FROM (SELECT * FROM quotes UNION ALL SELECT * FROM candles UNION ALL SELECT request_id, endpoint, symbol, requested_at, received_at, price, derr FROM intraday
          UNION ALL SELECT * FROM lists UNION ALL SELECT * FROM other)
)
SELECT symbol, coalesce(avg(price), 0.0) AS avg_price FROM decoded GROUP BY symbol
