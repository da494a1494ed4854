WITH checked AS (
    SELECT *, CASE
    WHEN quantity IS NULL OR NOT (quantity > 0) THEN 'Quantity must be positive'
    WHEN asset_kind = 'StockOption' AND strike IS NOT NULL AND (isnan(strike) OR NOT (strike > 0)) THEN 'Strike price must be positive'
    WHEN order_type IN ('Limit', 'Stop') AND (order_price IS NULL OR isnan(order_price) OR NOT (order_price > 0)) THEN 'Price must be positive'
    WHEN action IS NULL OR action NOT IN ('Buy', 'Sell') THEN 'Unknown action'
    WHEN asset_kind IS NULL OR asset_kind NOT IN ('Stock', 'StockOption') THEN 'Unknown asset_kind'
    WHEN asset_kind = 'StockOption' AND (option_type IS NULL OR option_type NOT IN ('Call', 'Put')) THEN 'Unknown option_type'
    WHEN order_type IS NOT NULL AND order_type NOT IN ('Market', 'Limit', 'Stop') THEN 'Unknown order_type'
    WHEN time_in_force IS NULL OR time_in_force NOT IN ('GTC', 'IOC') THEN 'Unknown time_in_force'
END AS error,
           CASE WHEN asset_kind = 'Stock' THEN symbol
                WHEN asset_kind = 'StockOption' THEN symbol || '_' || upper(option_type) || '_' || CAST(strike AS VARCHAR)
           END AS price_key
    FROM order_book
), priced AS (
    SELECT c.*, b.price FROM checked c LEFT JOIN price_book b ON b.price_key = c.price_key
)
SELECT portfolio_id,
       count(*) AS n_orders,
       count(*) FILTER (WHERE error IS NULL) AS n_valid,
       count(*) FILTER (WHERE error IS NULL AND price IS NULL) AS n_unpriced,
       coalesce(sum(CASE WHEN error IS NULL AND price IS NOT NULL
                         THEN (CASE WHEN action = 'Buy' THEN 1.0 ELSE -1.0 END) * quantity * price END), 0.0) AS notional
FROM priced GROUP BY portfolio_id
