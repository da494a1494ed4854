SELECT portfolio_id, seq, CASE WHEN asset_kind = 'Stock' THEN symbol WHEN asset_kind = 'StockOption' THEN symbol || '_' || upper(option_type) || '_' || CASE WHEN strike IS NULL THEN NULL WHEN isnan(strike) THEN 'NaN' WHEN isinf(strike) THEN CASE WHEN strike > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN strike = 0 AND signbit(strike) THEN '-0.0' WHEN strike <> 0 AND (abs(strike) >= 1e7 OR abs(strike) < 1e-3) THEN CAST(strike / pow(10, floor(log10(abs(strike)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(strike)))::BIGINT AS VARCHAR) ELSE CAST(strike AS VARCHAR) END END AS price_key
FROM order_book
