SELECT symbol, price, 'known' AS source FROM price_cache
UNION ALL
SELECT f.symbol, f.price, 'feed' AS source
FROM (SELECT DISTINCT symbol FROM lookup_requests WHERE symbol IS NOT NULL) r
JOIN price_feed f ON f.symbol = r.symbol
WHERE f.price IS NOT NULL AND r.symbol NOT IN (SELECT symbol FROM price_cache)
