SELECT portfolio_id, seq, 'FOK' AS time_in_force, 'PriceBelow' AS trigger_kind, 57.25::DOUBLE AS trigger_price FROM order_book
