WITH per_row AS (
    SELECT symbol, date, adj_close, close, high, low, open, volume, count(*) AS copies
    FROM daily_bars GROUP BY ALL
), flagged AS (
    SELECT symbol, date, copies,
           CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_strptime(date, '%Y-%m-%d') IS NULL
                     OR strftime(try_strptime(date, '%Y-%m-%d')::DATE, '%Y-%m-%d') <> date
                THEN copies ELSE 0 END AS bad,
           copies * ((adj_close IS NULL OR isnan(adj_close))::INT + (close IS NULL OR isnan(close))::INT
                     + (high IS NULL OR isnan(high))::INT + (low IS NULL OR isnan(low))::INT
                     + (open IS NULL OR isnan(open))::INT + (volume IS NULL)::INT) AS missing,
           CASE WHEN high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high) AND NOT isnan(low) AND high < low
                THEN copies ELSE 0 END AS hbl
    FROM per_row
), per_date AS (
    SELECT symbol, date, sum(copies) AS n, count(*) AS variants, sum(bad) AS bad, sum(missing) AS missing,
           sum(hbl) AS hbl
    FROM flagged GROUP BY symbol, date
)
SELECT symbol, sum(n)::BIGINT AS rows, (sum(n) - sum(variants))::BIGINT AS repeats,
       count(*) FILTER (WHERE variants >= 2)::BIGINT AS conflicts, sum(bad)::BIGINT AS bad_dates,
       sum(missing)::BIGINT AS missing_values, sum(hbl)::BIGINT AS high_below_low
FROM per_date GROUP BY symbol
