WITH checked AS (
    SELECT *, CASE
        WHEN quantity IS NULL OR NOT (quantity > 0) THEN 'Quantity must be positive'
        WHEN asset_kind = 'Stock' AND symbol = '' THEN 'Stock symbol must not be empty'
        WHEN asset_kind = 'StockOption' AND strike IS NOT NULL AND (isnan(strike) OR NOT (strike > 0)) THEN 'Strike price must be positive'
        WHEN asset_kind = 'StockOption' AND expiry IS NOT NULL AND NOT regexp_full_match(expiry, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'Expiry date must be in format YYYY-MM-DD'
        WHEN trigger_kind IN ('PriceAbove', 'PriceBelow') AND (trigger_price IS NULL OR isnan(trigger_price) OR NOT (trigger_price > 0)) THEN 'Trigger price (' || trigger_kind || ') must be positive'
        WHEN order_type IN ('Limit', 'Stop') AND (order_price IS NULL OR isnan(order_price) OR NOT (order_price > 0)) THEN 'Price must be positive'
        WHEN action IS NULL OR action NOT IN ('Buy', 'Sell') THEN 'Unknown action'
        WHEN asset_kind IS NULL OR asset_kind NOT IN ('Stock', 'StockOption') THEN 'Unknown asset_kind'
        WHEN asset_kind = 'StockOption' AND (option_type IS NULL OR option_type NOT IN ('Call', 'Put')) THEN 'Unknown option_type'
        WHEN order_type IS NOT NULL AND order_type NOT IN ('Market', 'Limit', 'Stop') THEN 'Unknown order_type'
        WHEN time_in_force IS NULL OR time_in_force NOT IN ('GTC', 'IOC', 'FOK') THEN 'Unknown time_in_force'
        WHEN trigger_kind IS NOT NULL AND trigger_kind NOT IN ('PriceAbove', 'PriceBelow') THEN 'Unknown trigger_kind'
    END AS error
    FROM order_book
)
SELECT * FROM checked WHERE error IS NOT NULL
