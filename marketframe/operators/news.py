"""News indicators for daily bars, and return forecasts and portfolios built on them.

News is reduced to one row per symbol and day before it meets the bars, so a
symbol that most articles name costs one row a day.  Windows then run over one
symbol's series, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.linalg import dot, product_sums, solve_moments, summed_moments
from marketframe.operators.features import series, whole_series
from marketframe.operators.regression import drop_unlabelled, error_metrics, fit_linear, predict
from marketframe.operators.trading_days import usable_returns

RETURN_FEATURES = ["ret", "ret_1", "ret_2"]
NEWS_FEATURES = ["news_count", "avg_sentiment"]
#: Names for the sign of an article's score.
TONES = {"positive": 1, "negative": -1, "neutral": 0}


def latest_articles(news: DataFrame) -> DataFrame:
    """``(article_id, published_at, symbols, sentiment)`` of every article as last revised; repeated deliveries count once."""
    columns = ["published_at", "symbols", "sentiment"]
    latest = news.groupBy("article_id").agg(F.max_by(F.struct(*columns), "revision").alias("last"))
    return latest.select("article_id", *[f"last.{c}" for c in columns])


def named_articles(news: DataFrame) -> DataFrame:
    """``(symbol, date, score)``: one row per article and symbol it names, with its UTC day and its score if usable.

    Symbols are trimmed and upper-cased, and count once per article; market-wide news names none and is left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86_400).cast("int"))
    named = F.array_distinct(F.transform(F.filter("symbols", lambda s: F.trim(s) != ""), lambda s: F.upper(F.trim(s))))
    score = F.when(~F.isnan("sentiment"), F.col("sentiment"))
    return latest_articles(news).select(F.explode(named).alias("symbol"), day.alias("date"), score.alias("score"))


def daily_news(news: DataFrame) -> DataFrame:
    """``(symbol, date, articles, scored, sentiment)``: articles per named symbol and UTC day, and the sum of their usable scores."""
    return named_articles(news).groupBy("symbol", "date").agg(
        F.count("*").alias("articles"), F.count("score").alias("scored"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("sentiment")
    )


def with_news_indicators(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Add ``news_count`` and ``avg_sentiment``: the news about a bar's symbol since its previous bar.

    News of days without trading counts for the next bar; news before a symbol's first bar or after its last
    counts for none.  Without scored news the sentiment is 0.0.
    """
    days = bars.select("symbol", "date", F.col("date").alias("bar_date")).unionByName(daily_news(news), allowMissingColumns=True)
    days = days.groupBy("symbol", "date").agg(*[F.max(c).alias(c) for c in ("bar_date", "articles", "scored", "sentiment")])
    following = series().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = days.withColumn("started", F.count("bar_date").over(so_far) > 0).withColumn("bar_date", F.min("bar_date").over(following))
    counted = placed.where("started and bar_date is not null and articles > 0").groupBy("symbol", F.col("bar_date").alias("date")).agg(
        F.sum("articles").alias("news_count"), (F.sum("sentiment") / F.nullif(F.sum("scored"), F.lit(0))).alias("avg_sentiment")
    )
    return bars.join(counted, ["symbol", "date"], "left").fillna({"news_count": 0, "avg_sentiment": 0.0})


def return_rows(indicators: DataFrame) -> DataFrame:
    """Each bar's return, the two before it and, as ``label``, the next one and its date; bars without a usable close are left out first."""
    usable = indicators.where("close > 0 and close < double('Infinity')")
    returns = usable.withColumn("ret", F.col("close") / F.lag("close").over(series()) - 1)
    return returns.select(
        "symbol", "date", "ret", F.lag("ret", 1).over(series()).alias("ret_1"), F.lag("ret", 2).over(series()).alias("ret_2"),
        *NEWS_FEATURES, F.lead("ret").over(series()).alias("label"), "close", F.lead("date").over(series()).alias("labelled_on"),
    )


def compare_forecasts(rows: DataFrame) -> DataFrame:
    """Errors per symbol of three forecasts of the next return: none, past returns, and past returns with news.

    ``rows`` comes from ``return_rows``.  The last fifth of a symbol's complete rows is scored; each model is
    fitted once on the other rows of all symbols.
    """
    complete = drop_unlabelled(rows).where("ret_2 is not null")
    size, place = F.count("*").over(whole_series()), F.row_number().over(series())
    split = complete.withColumn("is_test", place > size - F.floor(size / 5))
    train, scored = split.where("not is_test"), split.where("is_test")
    techniques = {"returns": RETURN_FEATURES, "returns_news": RETURN_FEATURES + NEWS_FEATURES}
    for name, features in techniques.items():
        scored = predict(scored, fit_linear(train, features, "label"), features, by=[], output=name)
    each = [F.struct(F.lit(name).alias("technique"), value.alias("prediction")) for name, value in
            (("no_change", F.lit(0.0)), *((name, F.col(name)) for name in techniques))]
    errors = error_metrics(scored.select("symbol", "label", F.inline(F.array(*each))), ["symbol", "technique"])
    return errors.select("symbol", "technique", F.col("n").alias("n_test"), "mae", "rmse", "r2")


def diversified_portfolio(rows: DataFrame, last_day: DataFrame) -> DataFrame:
    """Symbols with a positive forecast return, weighted by the inverse variance of their returns; weights sum to 1.

    ``rows`` comes from ``return_rows``; only symbols traded on the one date in ``last_day(date)`` are candidates.
    """
    features = RETURN_FEATURES + NEWS_FEATURES
    model = fit_linear(drop_unlabelled(rows), features, "label")
    today = rows.where("ret_2 is not null").join(F.broadcast(last_day), "date")
    spread = rows.groupBy("symbol").agg(F.stddev_samp("ret").alias("volatility"))
    chosen = predict(today, model, features, by=[], output="predicted_return").join(spread, "symbol").where("predicted_return > 0 and volatility > 0")
    chosen = chosen.select("symbol", "predicted_return", "volatility", (1 / F.col("volatility") ** 2).alias("share"), F.lit(1).alias("one"))
    total = chosen.groupBy("one").agg(F.sum("share").alias("total"))
    return chosen.join(F.broadcast(total), "one").select("symbol", "predicted_return", "volatility", (F.col("share") / F.col("total")).alias("weight"))



def backtest_portfolio(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """How ``diversified_portfolio`` would have done month by month, built each time from what was known before the month.

    ``rows`` comes from ``return_rows``, ``bars`` holds every clean bar.  The model of a month is fitted on all rows whose
    label was known before it; what a month adds to the fit is summed once and added up along the months.
    """
    features = RETURN_FEATURES + NEWS_FEATURES
    month = lambda day: F.trunc(day, "month").alias("month")
    # From here on tables have a row a month, or one a month and symbol.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = bars.groupBy(month("date")).agg(F.max("date").alias("last"))
    learned = drop_unlabelled(rows).where("ret_2 is not null").groupBy(month("labelled_on")).agg(*product_sums(features, "label"))
    sums = [c for c in learned.columns if c != "month"]
    known = months.join(learned, "month", "left").select("month", F.max("last").over(earlier).alias("date"), *[F.sum(c).over(earlier).alias(c) for c in sums])
    models = solve_moments(known.where("_n > 0").select("month", "date", *summed_moments(features)), features)

    so_far = series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = rows.withColumn("volatility", F.stddev_samp("ret").over(so_far)).where("ret_2 is not null")
    closing = rows.groupBy("symbol", month("date")).agg(F.max_by("close", "date").alias("sold_at"))
    scored = models.select("month", "date", F.col("intercept").alias("_b0"), F.col("coefficients").alias("_b")).join(candidates, "date")
    held = scored.join(closing, ["symbol", "month"], "left").select(
        "month", ((F.col("_b0") + dot(F.col("_b"), features) > 0) & (F.col("volatility") > 0)).alias("chosen"),
        (1 / F.nullif(F.col("volatility"), F.lit(0.0)) ** 2).alias("share"), F.coalesce(F.col("sold_at") / F.col("close") - 1, F.lit(0.0)).alias("gain"),
    )
    share = F.when(F.col("chosen"), F.col("share"))
    results = held.groupBy("month").agg(
        F.count_if("chosen").alias("n_stocks"), (F.sum(share * F.col("gain")) / F.sum(share)).alias("portfolio_return"), F.avg("gain").alias("market_return")
    )
    value = F.exp(F.sum(F.log1p("portfolio_return")).over(Window.orderBy("month")))
    return models.select("month").join(results, "month", "left").fillna(0, ["n_stocks"]).fillna(0.0, ["portfolio_return"]).withColumn("value", value)


def news_event_study(bars: DataFrame, news: DataFrame, days: int = 5) -> DataFrame:
    """Mean return, and mean return beyond the market's, from ``days`` bars before to ``days`` after an article, by its tone.

    An event is a scored article and a symbol it names.  Its day 0 is the symbol's first bar on or after the day of
    publication; articles before a symbol's first bar or after its last have none.  Events are counted per bar first, so
    that a symbol that most articles name costs one row a bar.
    """
    moved = usable_returns(bars)
    market = moved.groupBy("date").agg(F.avg("ret").alias("market"))
    counts = named_articles(news).where("score is not null").groupBy("symbol", "date").agg(
        *[F.count_if(F.signum("score") == sign).alias(tone) for tone, sign in TONES.items()]
    )
    known = moved.join(market, "date").withColumn("bar", F.col("date"))
    following = series().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = known.unionByName(counts, allowMissingColumns=True).groupBy("symbol", "date").agg(*[F.max(c).alias(c) for c in ("bar", "ret", "market", *TONES)])
    placed = placed.withColumn("started", F.count("bar").over(so_far) > 0).withColumn("bar", F.min("bar").over(following)).where("started and bar is not null")
    of_bar = placed.groupBy("symbol", F.col("bar").alias("date")).agg(
        F.max("ret").alias("ret"), F.max("market").alias("market"), *[F.coalesce(F.sum(tone), F.lit(0)).alias(tone) for tone in TONES]
    )
    met = [
        F.struct(F.lit(tone).alias("tone"), F.lit(day).alias("day"), F.lag(tone, day, 0).over(series()).alias("events"))
        for tone in TONES for day in range(-days, days + 1)
    ]
    seen = of_bar.select("symbol", "ret", "market", F.array(*met).alias("met")).where("ret is not null").select("ret", "market", F.inline("met")).where("events > 0")
    mean = lambda value: F.sum(F.col("events") * value) / F.sum("events")
    return seen.groupBy("tone", "day").agg(
        F.sum("events").alias("n_events"), mean(F.col("ret")).alias("mean_return"), mean(F.col("ret") - F.col("market")).alias("mean_excess")
    )
