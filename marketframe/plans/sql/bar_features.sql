WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
    FROM daily_bars
), keyed AS (
    SELECT * FROM parsed
    WHERE symbol IS NOT NULL AND symbol <> '' AND d IS NOT NULL AND strftime(d, '%Y-%m-%d') = date
), clean AS (
    SELECT symbol, d AS date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
           any_value(close) AS close, any_value(adj_close) AS adj_close, any_value(volume) AS volume
    FROM keyed GROUP BY symbol, d
    HAVING count(DISTINCT (adj_close, close, high, low, open, volume)) = 1
), filled AS (
    SELECT symbol, date, CASE WHEN close IS NULL OR isnan(close) THEN 0.0 ELSE close END AS close FROM clean
)
SELECT symbol, date, close,
       lead(close) OVER w AS next_close,
       avg(close) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean,
       coalesce(stddev_samp(close) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS rolling_volatility
FROM filled
WINDOW w AS (PARTITION BY symbol ORDER BY date)
