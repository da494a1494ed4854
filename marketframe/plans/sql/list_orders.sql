SELECT portfolio_id, seq, row_number() OVER (PARTITION BY portfolio_id ORDER BY seq) AS position,
       symbol, action, quantity
FROM order_book
