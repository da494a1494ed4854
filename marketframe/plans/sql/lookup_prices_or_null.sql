SELECT r.batch_id, r.symbol, f.price,
       CASE WHEN r.symbol IS NULL THEN 'no_symbol'
            WHEN f.symbol IS NULL THEN 'unknown_symbol'
            WHEN f.price IS NULL THEN 'source_failed' END AS error
FROM (SELECT DISTINCT batch_id, symbol FROM lookup_requests) r
LEFT JOIN price_feed f ON f.symbol = r.symbol
