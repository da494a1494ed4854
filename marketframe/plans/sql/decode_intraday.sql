WITH p AS (
    SELECT request_id, any_value(endpoint) AS endpoint, any_value(symbol) AS symbol,
           any_value(requested_at) AS requested_at, any_value(received_at) AS received_at, any_value(body) AS body
    FROM feed_payloads WHERE endpoint = 'intraday' GROUP BY request_id
), j AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), i AS (
    SELECT *, json_type(doc, '$."Time Series (1min)"') AS ts_type,
           CASE WHEN json_type(doc, '$."Time Series (1min)"') = 'OBJECT' THEN coalesce(list_bool_and(list_transform(json_extract(doc, '$."Time Series (1min)".*'), lambda x: coalesce(json_type(x, '$.open') = 'VARCHAR' AND json_type(x, '$.high') = 'VARCHAR' AND json_type(x, '$.low') = 'VARCHAR' AND json_type(x, '$.close') = 'VARCHAR' AND json_type(x, '$.volume') = 'VARCHAR', false))), true) END AS ts_ok,
           CASE WHEN json_type(doc, 'Information') = 'VARCHAR' THEN doc->>'$.Information' END AS info
    FROM j
), d AS (
    SELECT request_id, symbol, received_at,
           CASE WHEN body IS NULL THEN 'request_failed'
                WHEN doc IS NULL THEN 'malformed'
                WHEN ts_type IS NOT NULL AND NOT coalesce(ts_ok, false) THEN 'malformed'
                WHEN ts_type IS NOT NULL AND json_array_length(json_keys(doc, '$."Time Series (1min)"')::JSON) = 0 THEN 'no_data'
                WHEN ts_type IS NOT NULL THEN NULL
                WHEN info IS NOT NULL THEN 'provider_message'
                ELSE 'no_data' END AS error,
           doc, info
    FROM i
), s AS (
    SELECT request_id, symbol, received_at,
           CASE WHEN error IS NULL THEN json_extract(doc, '$."Time Series (1min)"')::MAP(VARCHAR, STRUCT(open VARCHAR, high VARCHAR, low VARCHAR, close VARCHAR, volume VARCHAR)) END AS series,
           CASE WHEN error = 'provider_message' THEN info END AS message,
           error
    FROM d
)
SELECT * FROM s
