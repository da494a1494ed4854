WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM daily_bars
), keyed AS (
    SELECT * FROM parsed
    WHERE symbol IS NOT NULL AND symbol <> '' AND d IS NOT NULL AND strftime(d, '%Y-%m-%d') = date
), clean AS (
    SELECT symbol, d AS date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
           any_value(close) AS close, any_value(adj_close) AS adj_close, any_value(volume) AS volume
    FROM keyed GROUP BY symbol, d
    HAVING count(DISTINCT (adj_close, close, high, low, open, volume)) = 1
), candles AS (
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
    ), e AS (
        SELECT request_id, symbol, received_at, t, o, h, l, c, v, unnest(range(1, least(len(t), len(c)) + 1)) AS pos
        FROM d WHERE error IS NULL
    ), x AS (
        SELECT request_id, symbol, received_at, pos::INT AS pos, t[pos] AS epoch, to_timestamp(t[pos]) AS candle_time,
               o[pos] AS open, h[pos] AS high, l[pos] AS low, c[pos] AS close, v[pos] AS volume
        FROM e
    )
    SELECT symbol, (candle_time AT TIME ZONE 'UTC')::DATE AS date,
           arg_max(open, (received_at, request_id, candle_time)) AS open, arg_max(high, (received_at, request_id, candle_time)) AS high,
           arg_max(low, (received_at, request_id, candle_time)) AS low, arg_max(close, (received_at, request_id, candle_time)) AS close,
           arg_max(volume, (received_at, request_id, candle_time)) AS volume,
           arg_max(request_id, (received_at, request_id, candle_time)) AS source_request_id
    FROM x GROUP BY ALL
)
SELECT coalesce(b.symbol, c.symbol) AS symbol, coalesce(b.date, c.date) AS date,
       coalesce(CASE WHEN NOT isnan(b.open::DOUBLE) THEN b.open::DOUBLE END, c.open) AS open,
       coalesce(CASE WHEN NOT isnan(b.high::DOUBLE) THEN b.high::DOUBLE END, c.high) AS high,
       coalesce(CASE WHEN NOT isnan(b.low::DOUBLE) THEN b.low::DOUBLE END, c.low) AS low,
       coalesce(CASE WHEN NOT isnan(b.close::DOUBLE) THEN b.close::DOUBLE END, c.close) AS close,
       coalesce(CASE WHEN NOT isnan(b.volume::DOUBLE) THEN b.volume::DOUBLE END, c.volume) AS volume,
       CASE WHEN NOT isnan(b.adj_close) THEN b.adj_close END AS adj_close,
       CASE WHEN b.symbol IS NULL THEN 'candles'
            WHEN (b.open IS NULL OR isnan(b.open::DOUBLE)) AND c.open IS NOT NULL
              OR (b.high IS NULL OR isnan(b.high::DOUBLE)) AND c.high IS NOT NULL
              OR (b.low IS NULL OR isnan(b.low::DOUBLE)) AND c.low IS NOT NULL
              OR (b.close IS NULL OR isnan(b.close::DOUBLE)) AND c.close IS NOT NULL
              OR (b.volume IS NULL OR isnan(b.volume::DOUBLE)) AND c.volume IS NOT NULL THEN 'filled'
            ELSE 'bars' END AS source
FROM clean b FULL JOIN candles c ON c.symbol = b.symbol AND c.date = b.date
