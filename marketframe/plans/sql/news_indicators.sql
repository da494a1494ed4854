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
), features AS (
    SELECT symbol, date, close,
           lead(close) OVER w AS next_close,
           avg(close) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean,
           coalesce(stddev_samp(close) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS rolling_volatility
    FROM filled
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), articles AS (
    SELECT article_id, any_value(published_at) AS published_at, arg_max(coalesce(symbols, []), revision) AS symbols,
           arg_max({'score': sentiment}, revision).score AS score
    FROM news GROUP BY article_id
), named AS (
    SELECT DISTINCT article_id, (published_at AT TIME ZONE 'UTC')::DATE AS day,
           CASE WHEN NOT isnan(score) THEN score END AS score, upper(trim(s.name)) AS symbol
    FROM articles, unnest(symbols) AS s(name) WHERE trim(s.name) <> ''
), bars AS (
    SELECT symbol, date, coalesce(lag(date) OVER (PARTITION BY symbol ORDER BY date), date - 1) AS previous FROM features
), counted AS (
    SELECT b.symbol, b.date, count(*) AS news_count, avg(score) AS avg_sentiment
    FROM bars b JOIN named n ON n.symbol = b.symbol AND n.day > b.previous AND n.day <= b.date GROUP BY ALL
)
SELECT f.*, coalesce(news_count, 0) AS news_count, coalesce(avg_sentiment, 0.0) AS avg_sentiment
FROM features f LEFT JOIN counted c ON c.symbol = f.symbol AND c.date = f.date
