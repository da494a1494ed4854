SELECT DISTINCT r.batch_id, r.symbol, f.price
FROM lookup_requests r JOIN price_feed f ON f.symbol = r.symbol
WHERE f.price IS NOT NULL
