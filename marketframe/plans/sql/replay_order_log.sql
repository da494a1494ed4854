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
