SELECT date, symbol,
       CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 0.0 ELSE adj_close END AS adj_close,
       CASE WHEN close IS NULL OR isnan(close) THEN 0.0 ELSE close END AS close,
       CASE WHEN high IS NULL OR isnan(high) THEN 0.0 ELSE high END AS high,
       CASE WHEN low IS NULL OR isnan(low) THEN 0.0 ELSE low END AS low,
       CASE WHEN open IS NULL OR isnan(open) THEN 0.0 ELSE open END AS open,
       coalesce(volume, 0) AS volume
FROM daily_bars
