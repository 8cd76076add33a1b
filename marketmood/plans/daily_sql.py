"""DuckDB reference queries for :mod:`marketmood.plans.daily`."""

from marketmood.plans.collection_sql import PRICE_FILE_ROWS_SQL
from marketmood.plans.prices_sql import BARS_SQL, DAILY_RETURNS_SQL
from marketmood.plans.sentiment_sql import SCORED_NEWS_SQL

_MEASURES_SQL = """
avg(CASE sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 END) AS avg_sentiment,
count(text) AS news_volume,
avg(sentiment_prob_positive) FILTER (isfinite(sentiment_prob_positive)) AS prob_positive_mean,
avg(sentiment_prob_negative) FILTER (isfinite(sentiment_prob_negative)) AS prob_negative_mean,
avg(sentiment_prob_neutral) FILTER (isfinite(sentiment_prob_neutral)) AS prob_neutral_mean,
prob_positive_mean - prob_negative_mean AS sentiment_spread,
count(*) FILTER (sentiment_label = 'positive') AS count_positive,
count(*) FILTER (sentiment_label = 'negative') AS count_negative,
count(*) FILTER (sentiment_label = 'neutral') AS count_neutral
"""

_FILLED_MEASURES_SQL = """
coalesce(avg_sentiment, 0) AS avg_sentiment, coalesce(news_volume, 0) AS news_volume,
coalesce(prob_positive_mean, 1 / 3) AS prob_positive_mean, coalesce(prob_negative_mean, 1 / 3) AS prob_negative_mean,
coalesce(prob_neutral_mean, 1 / 3) AS prob_neutral_mean, coalesce(sentiment_spread, 0) AS sentiment_spread,
coalesce(count_positive, 0) AS count_positive, coalesce(count_negative, 0) AS count_negative,
coalesce(count_neutral, 0) AS count_neutral
"""

DAILY_SENTIMENT_SQL = f"""
SELECT ticker, date, {_MEASURES_SQL} FROM scored_news WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date
"""

DAILY_SENTIMENT_FROM_FEED_SQL = f"""
SELECT ticker, date, {_MEASURES_SQL} FROM (SELECT *, processed_text AS text FROM ({SCORED_NEWS_SQL}))
WHERE ticker IS NOT NULL GROUP BY ticker, date
"""

BARS_WITH_SENTIMENT_SQL = f"""
SELECT bars.*, {_FILLED_MEASURES_SQL} FROM ({BARS_SQL}) AS bars LEFT JOIN ({DAILY_SENTIMENT_SQL}) USING (ticker, date)
"""

COMBINED_PRICE_FILES_SQL = f"""
WITH bars AS (
    SELECT ticker, date, open, high, low, close, volume FROM ({PRICE_FILE_ROWS_SQL})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, date)
)
SELECT bars.*, {_FILLED_MEASURES_SQL}, close / lag(close) OVER history - 1 AS daily_return
FROM bars LEFT JOIN ({DAILY_SENTIMENT_SQL}) USING (ticker, date)
WINDOW history AS (PARTITION BY ticker ORDER BY date)
QUALIFY lag(close) OVER history != 0
"""

SENTIMENT_BY_TRADING_DAY_SQL = f"""
SELECT bars.ticker, bars.date, {_MEASURES_SQL}, count(*) FILTER (news.date < bars.date) AS moved_rows
FROM (SELECT * FROM scored_news WHERE date IS NOT NULL) AS news
ASOF JOIN ({BARS_SQL}) AS bars ON news.ticker = bars.ticker AND news.date <= bars.date
GROUP BY bars.ticker, bars.date
"""

NEWS_DAYS_WITHOUT_BAR_SQL = f"""
WITH bars AS MATERIALIZED ({BARS_SQL})
SELECT ticker, date, count(*) AS articles,
       CASE WHEN first_bar IS NULL THEN 'unknown_ticker'
            WHEN date < first_bar OR date > last_bar THEN 'outside_history' ELSE 'no_session' END AS reason
FROM scored_news ANTI JOIN bars USING (ticker, date)
LEFT JOIN (SELECT ticker, min(date) AS first_bar, max(date) AS last_bar FROM bars GROUP BY ticker) USING (ticker)
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""

SENTIMENT_COVERAGE_SQL = f"""
WITH days AS (
    SELECT ticker, date, count(text) AS articles FROM ({BARS_SQL}) LEFT JOIN scored_news USING (ticker, date)
    GROUP BY ticker, date
),
stretches AS (
    SELECT ticker, count(*) AS size, count(*) FILTER (articles = 0) AS quiet, sum(articles) AS stories
    FROM (SELECT *, sum(articles) OVER (PARTITION BY ticker ORDER BY date) AS stretch FROM days)
    GROUP BY ticker, stretch
)
SELECT ticker, sum(size)::BIGINT AS bars, sum(size - quiet)::BIGINT AS bars_with_news,
       bars_with_news / bars AS coverage, sum(stories)::BIGINT AS articles, max(quiet) AS longest_gap
FROM stretches GROUP BY ticker
"""

COMBINED_SQL = f"""
SELECT bars.*, daily_return FROM ({BARS_WITH_SENTIMENT_SQL}) AS bars JOIN ({DAILY_RETURNS_SQL}) USING (ticker, date)
"""

SENTIMENT_LAGS_SQL = f"""
SELECT ticker, date,
       lag(avg_sentiment, 1, 0) OVER history AS avg_sentiment_lag1,
       lag(avg_sentiment, 3, 0) OVER history AS avg_sentiment_lag3,
       lag(avg_sentiment, 5, 0) OVER history AS avg_sentiment_lag5,
       lag(prob_positive_mean, 1, 1 / 3) OVER history AS prob_positive_mean_lag1,
       lag(prob_negative_mean, 1, 1 / 3) OVER history AS prob_negative_mean_lag1,
       lag(prob_neutral_mean, 1, 1 / 3) OVER history AS prob_neutral_mean_lag1,
       lag(sentiment_spread, 1, 0) OVER history AS sentiment_spread_lag1,
       lag(count_positive, 1, 0) OVER history AS count_positive_lag1,
       lag(count_negative, 1, 0) OVER history AS count_negative_lag1,
       lag(count_neutral, 1, 0) OVER history AS count_neutral_lag1,
       lag(news_volume, 1, 0) OVER history AS news_volume_lag1
FROM ({COMBINED_SQL})
WINDOW history AS (PARTITION BY ticker ORDER BY date)
"""

INTERACTION_COLUMNS_SQL = """
news_volume_lag1 * avg_sentiment_lag1 AS sentiment_volume_interaction,
news_volume_lag1 * prob_positive_mean_lag1 AS positive_volume_interaction,
news_volume_lag1 * prob_negative_mean_lag1 AS negative_volume_interaction,
news_volume_lag1 * sentiment_spread_lag1 AS spread_volume_interaction
"""

VOLUME_INTERACTIONS_SQL = (
    f"SELECT ticker, date, {INTERACTION_COLUMNS_SQL} FROM ({SENTIMENT_LAGS_SQL})"
)

SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH pairs AS (
    SELECT ticker, lag_rows, daily_return,
           lag(avg_sentiment, lag_rows, 0) OVER (PARTITION BY ticker, lag_rows ORDER BY date) AS sentiment
    FROM (SELECT *, unnest([0, 1, 3, 5]) AS lag_rows FROM ({COMBINED_SQL}))
)
SELECT ticker, lag_rows, count(*) AS n,
       CASE WHEN count(DISTINCT daily_return) > 1 AND count(DISTINCT sentiment) > 1
            THEN corr(daily_return, sentiment) END AS r
FROM pairs GROUP BY ticker, lag_rows
"""

RETURNS_BY_NEWS_TONE_SQL = f"""
SELECT CASE WHEN news_volume = 0 THEN 'no_news' WHEN avg_sentiment < 0 THEN 'negative'
            WHEN avg_sentiment > 0 THEN 'positive' ELSE 'neutral' END AS tone,
       count(*) AS n, avg(next_return) AS mean_next_return, sqrt(var_samp(next_return) / n) AS standard_error,
       count(*) FILTER (next_return > 0) / n AS up_share
FROM (SELECT *, lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return FROM ({COMBINED_SQL}))
WHERE next_return IS NOT NULL
GROUP BY tone
"""

ARTICLE_REACTIONS_SQL = rf"""
WITH articles AS (
    SELECT news_id, ticker, sentiment_label, trim(datetime, ' ') AS written,
           floor(CASE WHEN regexp_full_match(written, '-?[\d.]+') THEN written::DOUBLE
                      WHEN length(written) = 10 THEN epoch(date) + 86399
                      ELSE epoch((written || if(regexp_matches(written, 'Z|[+-]..:..$'), '', 'Z'))::TIMESTAMPTZ)
                 END)::BIGINT AS second
    FROM ({SCORED_NEWS_SQL}) JOIN news_feed USING (news_id)
),
closes AS (
    SELECT ticker, date, epoch(timezone('America/New_York', date + INTERVAL 16 HOUR))::BIGINT AS second,
           close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS reaction
    FROM ({BARS_SQL})
)
SELECT news_id, articles.ticker, sentiment_label, make_timestamp(articles.second * 1000000) AS published_at,
       date AS session_date, reaction
FROM articles ASOF LEFT JOIN closes ON articles.ticker = closes.ticker AND articles.second < closes.second
"""

EVENT_STUDY_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT *, daily_return - avg(daily_return) OVER (PARTITION BY date) AS abnormal, row_number() OVER history AS n,
           count(*) OVER (PARTITION BY ticker) AS size,
           sum(news_volume) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual
    FROM ({COMBINED_SQL})
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
),
paths AS (
    SELECT ['negative', 'neutral', 'positive'][sign(event.avg_sentiment) + 2] AS tone,
           (near.n - event.n)::INT AS offset_rows, near.abnormal,
           sum(near.abnormal) OVER (PARTITION BY event.ticker, event.n ORDER BY near.n) AS cumulative
    FROM days AS event JOIN days AS near ON near.ticker = event.ticker AND near.n BETWEEN event.n - 5 AND event.n + 5
    WHERE event.n BETWEEN 21 AND event.size - 5 AND event.news_volume >= 3 AND 20 * event.news_volume >= 3 * event.usual
)
SELECT tone, offset_rows, count(*) AS n_events, avg(abnormal) AS mean_abnormal, avg(cumulative) AS mean_cumulative,
       stddev_samp(cumulative) / sqrt(n_events) AS std_error
FROM paths GROUP BY tone, offset_rows
"""
