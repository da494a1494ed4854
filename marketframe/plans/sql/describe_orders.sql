SELECT portfolio_id, seq, CASE WHEN order_type IS NULL THEN coalesce(CAST(action AS VARCHAR), 'null') || ' ' || coalesce(CAST(quantity AS VARCHAR), 'null') || ' of ' || CASE WHEN asset_kind = 'Stock' THEN 'Stock(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ')' ELSE 'StockOption(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ',' || coalesce(CAST(option_type AS VARCHAR), 'null') || ',' || CASE WHEN strike IS NULL THEN 'None' ELSE 'Some(' || CASE WHEN strike IS NULL THEN NULL WHEN isnan(strike) THEN 'NaN' WHEN isinf(strike) THEN CASE WHEN strike > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN strike = 0 AND signbit(strike) THEN '-0.0' WHEN strike <> 0 AND (abs(strike) >= 1e7 OR abs(strike) < 1e-3) THEN CAST(strike / pow(10, floor(log10(abs(strike)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(strike)))::BIGINT AS VARCHAR) ELSE CAST(strike AS VARCHAR) END || ')' END || ',' || CASE WHEN expiry IS NULL THEN 'None' ELSE 'Some(' || expiry || ')' END || ')' END || ' with no specific order type' ELSE coalesce(CAST(action AS VARCHAR), 'null') || ' ' || coalesce(CAST(quantity AS VARCHAR), 'null') || ' of ' || CASE WHEN asset_kind = 'Stock' THEN 'Stock(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ')' ELSE 'StockOption(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ',' || coalesce(CAST(option_type AS VARCHAR), 'null') || ',' || CASE WHEN strike IS NULL THEN 'None' ELSE 'Some(' || CASE WHEN strike IS NULL THEN NULL WHEN isnan(strike) THEN 'NaN' WHEN isinf(strike) THEN CASE WHEN strike > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN strike = 0 AND signbit(strike) THEN '-0.0' WHEN strike <> 0 AND (abs(strike) >= 1e7 OR abs(strike) < 1e-3) THEN CAST(strike / pow(10, floor(log10(abs(strike)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(strike)))::BIGINT AS VARCHAR) ELSE CAST(strike AS VARCHAR) END || ')' END || ',' || CASE WHEN expiry IS NULL THEN 'None' ELSE 'Some(' || expiry || ')' END || ')' END || ' as ' || CASE WHEN order_type IN ('Limit', 'Stop') THEN order_type || '(' || coalesce(CASE WHEN order_price IS NULL THEN NULL WHEN isnan(order_price) THEN 'NaN' WHEN isinf(order_price) THEN CASE WHEN order_price > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN order_price = 0 AND signbit(order_price) THEN '-0.0' WHEN order_price <> 0 AND (abs(order_price) >= 1e7 OR abs(order_price) < 1e-3) THEN CAST(order_price / pow(10, floor(log10(abs(order_price)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(order_price)))::BIGINT AS VARCHAR) ELSE CAST(order_price AS VARCHAR) END, 'null') || ')' ELSE order_type END || ' with ' || coalesce(CAST(time_in_force AS VARCHAR), 'null') END AS line
FROM order_book
