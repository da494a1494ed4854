SELECT symbol, count(*) AS n FROM daily_bars GROUP BY symbol
