SELECT DISTINCT symbol FROM daily_bars
