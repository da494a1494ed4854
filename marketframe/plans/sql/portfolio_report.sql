WITH survivors AS (
WITH log AS (
    SELECT DISTINCT * FROM order_log
), adds AS (
    SELECT * FROM log WHERE op = 'add'
), removes AS (
    SELECT portfolio_id, action, quantity, asset_kind, symbol, option_type, strike, expiry, order_type, order_price, time_in_force, trigger_kind, trigger_price, status, max(seq) AS removed_at
    FROM log WHERE op = 'remove' GROUP BY ALL
)
SELECT a.portfolio_id, a.seq, a.action, a.quantity, a.asset_kind, a.symbol, a.option_type, a.strike, a.expiry, a.order_type, a.order_price, a.time_in_force, a.trigger_kind, a.trigger_price, a.status
FROM adds a
WHERE NOT EXISTS (
    SELECT 1 FROM removes r
    WHERE r.portfolio_id = a.portfolio_id
      AND r.action IS NOT DISTINCT FROM a.action
      AND r.quantity IS NOT DISTINCT FROM a.quantity
      AND r.asset_kind IS NOT DISTINCT FROM a.asset_kind
      AND r.symbol IS NOT DISTINCT FROM a.symbol
      AND r.option_type IS NOT DISTINCT FROM a.option_type
      AND r.strike IS NOT DISTINCT FROM a.strike
      AND r.expiry IS NOT DISTINCT FROM a.expiry
      AND r.order_type IS NOT DISTINCT FROM a.order_type
      AND r.order_price IS NOT DISTINCT FROM a.order_price
      AND r.time_in_force IS NOT DISTINCT FROM a.time_in_force
      AND r.trigger_kind IS NOT DISTINCT FROM a.trigger_kind
      AND r.trigger_price IS NOT DISTINCT FROM a.trigger_price
      AND r.status IS NOT DISTINCT FROM a.status
      AND r.removed_at > a.seq
)
)
SELECT portfolio_id, seq, row_number() OVER (PARTITION BY portfolio_id ORDER BY seq) AS position,
       CASE
        WHEN quantity IS NULL OR NOT (quantity > 0) THEN 'Quantity must be positive'
        WHEN asset_kind = 'StockOption' AND strike IS NOT NULL AND (isnan(strike) OR NOT (strike > 0)) THEN 'Strike price must be positive'
        WHEN order_type IN ('Limit', 'Stop') AND (order_price IS NULL OR isnan(order_price) OR NOT (order_price > 0)) THEN 'Price must be positive'
        WHEN action IS NULL OR action NOT IN ('Buy', 'Sell') THEN 'Unknown action'
        WHEN asset_kind IS NULL OR asset_kind NOT IN ('Stock', 'StockOption') THEN 'Unknown asset_kind'
        WHEN asset_kind = 'StockOption' AND (option_type IS NULL OR option_type NOT IN ('Call', 'Put')) THEN 'Unknown option_type'
        WHEN order_type IS NOT NULL AND order_type NOT IN ('Market', 'Limit', 'Stop') THEN 'Unknown order_type'
        WHEN time_in_force IS NULL OR time_in_force NOT IN ('GTC', 'IOC') THEN 'Unknown time_in_force'
    END AS error,
       CASE WHEN order_type IS NULL THEN coalesce(CAST(action AS VARCHAR), 'null') || ' ' || coalesce(CAST(quantity AS VARCHAR), 'null') || ' of ' || CASE WHEN asset_kind = 'Stock' THEN 'Stock(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ')' ELSE 'StockOption(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ',' || coalesce(CAST(option_type AS VARCHAR), 'null') || ',' || CASE WHEN strike IS NULL THEN 'None' ELSE 'Some(' || CASE WHEN strike IS NULL THEN NULL WHEN isnan(strike) THEN 'NaN' WHEN isinf(strike) THEN CASE WHEN strike > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN strike = 0 AND signbit(strike) THEN '-0.0' WHEN strike <> 0 AND (abs(strike) >= 1e7 OR abs(strike) < 1e-3) THEN CAST(strike / pow(10, floor(log10(abs(strike)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(strike)))::BIGINT AS VARCHAR) ELSE CAST(strike AS VARCHAR) END || ')' END || ',' || CASE WHEN expiry IS NULL THEN 'None' ELSE 'Some(' || expiry || ')' END || ')' END || ' with no specific order type' ELSE coalesce(CAST(action AS VARCHAR), 'null') || ' ' || coalesce(CAST(quantity AS VARCHAR), 'null') || ' of ' || CASE WHEN asset_kind = 'Stock' THEN 'Stock(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ')' ELSE 'StockOption(' || coalesce(CAST(symbol AS VARCHAR), 'null') || ',' || coalesce(CAST(option_type AS VARCHAR), 'null') || ',' || CASE WHEN strike IS NULL THEN 'None' ELSE 'Some(' || CASE WHEN strike IS NULL THEN NULL WHEN isnan(strike) THEN 'NaN' WHEN isinf(strike) THEN CASE WHEN strike > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN strike = 0 AND signbit(strike) THEN '-0.0' WHEN strike <> 0 AND (abs(strike) >= 1e7 OR abs(strike) < 1e-3) THEN CAST(strike / pow(10, floor(log10(abs(strike)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(strike)))::BIGINT AS VARCHAR) ELSE CAST(strike AS VARCHAR) END || ')' END || ',' || CASE WHEN expiry IS NULL THEN 'None' ELSE 'Some(' || expiry || ')' END || ')' END || ' as ' || CASE WHEN order_type IN ('Limit', 'Stop') THEN order_type || '(' || coalesce(CASE WHEN order_price IS NULL THEN NULL WHEN isnan(order_price) THEN 'NaN' WHEN isinf(order_price) THEN CASE WHEN order_price > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN order_price = 0 AND signbit(order_price) THEN '-0.0' WHEN order_price <> 0 AND (abs(order_price) >= 1e7 OR abs(order_price) < 1e-3) THEN CAST(order_price / pow(10, floor(log10(abs(order_price)))) AS VARCHAR) || 'E' || CAST(floor(log10(abs(order_price)))::BIGINT AS VARCHAR) ELSE CAST(order_price AS VARCHAR) END, 'null') || ')' ELSE order_type END || ' with ' || coalesce(CAST(time_in_force AS VARCHAR), 'null') END AS line
FROM survivors
