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
)
SELECT symbol, arg_max_null(date, date) AS date, arg_max_null(open, date) AS open, arg_max_null(high, date) AS high,
       arg_max_null(low, date) AS low, arg_max_null(close, date) AS close, arg_max_null(adj_close, date) AS adj_close,
       arg_max_null(volume, date) AS volume
FROM clean GROUP BY symbol
