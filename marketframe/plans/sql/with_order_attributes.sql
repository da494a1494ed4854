SELECT portfolio_id, seq, 'Limit' AS order_type, 100.0::DOUBLE AS order_price, 'GTC' AS time_in_force FROM order_book
