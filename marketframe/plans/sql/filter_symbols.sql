SELECT * FROM daily_bars WHERE symbol IN ('QZV', 'XJQ')
