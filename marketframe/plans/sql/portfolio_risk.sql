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
), returns AS (
    SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
    FROM clean WHERE close > 0 AND isfinite(close)
), prices AS (
    SELECT symbol, arg_max(close, date) AS price, stddev_samp(ret) AS spread FROM returns GROUP BY symbol HAVING count(ret) > 1
), checked AS (
    SELECT *, CASE
    WHEN quantity IS NULL OR NOT (quantity > 0) THEN 'Quantity must be positive'
    WHEN asset_kind = 'StockOption' AND strike IS NOT NULL AND (isnan(strike) OR NOT (strike > 0)) THEN 'Strike price must be positive'
    WHEN order_type IN ('Limit', 'Stop') AND (order_price IS NULL OR isnan(order_price) OR NOT (order_price > 0)) THEN 'Price must be positive'
    WHEN action IS NULL OR action NOT IN ('Buy', 'Sell') THEN 'Unknown action'
    WHEN asset_kind IS NULL OR asset_kind NOT IN ('Stock', 'StockOption') THEN 'Unknown asset_kind'
    WHEN asset_kind = 'StockOption' AND (option_type IS NULL OR option_type NOT IN ('Call', 'Put')) THEN 'Unknown option_type'
    WHEN order_type IS NOT NULL AND order_type NOT IN ('Market', 'Limit', 'Stop') THEN 'Unknown order_type'
    WHEN time_in_force IS NULL OR time_in_force NOT IN ('GTC', 'IOC') THEN 'Unknown time_in_force'
END AS error
    FROM order_book
), held AS (
    SELECT portfolio_id, symbol, sum(CASE WHEN action = 'Buy' THEN quantity ELSE -quantity END) AS quantity
    FROM checked WHERE error IS NULL AND asset_kind = 'Stock' GROUP BY ALL HAVING sum(CASE WHEN action = 'Buy' THEN quantity ELSE -quantity END) <> 0
), valued AS (
    SELECT h.*, quantity * price AS value, spread FROM held h LEFT JOIN prices p ON p.symbol = h.symbol
), totals AS (
    SELECT portfolio_id, count(*) AS n_holdings, count(*) - count(value) AS n_unpriced, sum(abs(value)) AS gross_value, sum(abs(value) * spread) AS undiversified
    FROM valued GROUP BY ALL
), changes AS (
    SELECT portfolio_id, date, sum(value * ret) AS change
    FROM valued v JOIN returns r ON r.symbol = v.symbol AND ret IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), risk AS (
    SELECT portfolio_id, stddev_samp(change) AS volatility, min(change) AS worst_change FROM changes GROUP BY ALL
)
SELECT p.portfolio_id, coalesce(n_holdings, 0) AS n_holdings, coalesce(n_unpriced, 0) AS n_unpriced, coalesce(gross_value, 0.0) AS gross_value,
       volatility, undiversified, worst_change
FROM (SELECT DISTINCT portfolio_id FROM order_book) p LEFT JOIN totals USING (portfolio_id) LEFT JOIN risk USING (portfolio_id)
