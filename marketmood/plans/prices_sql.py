"""DuckDB SQL equivalents of the queries in :mod:`marketmood.plans.prices`."""

IS_VALID_BAR_SQL = "date IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)"

CLEAN_PRICE_BARS_SQL = f"""
SELECT ticker, date, bar_id, open, high, low, close, volume, count(*) OVER day AS versions
FROM price_bars WHERE {IS_VALID_BAR_SQL}
WINDOW day AS (PARTITION BY ticker, date)
QUALIFY bar_id = max(bar_id) OVER day
"""

BARS_SQL = f"SELECT * EXCLUDE (bar_id, versions) FROM ({CLEAN_PRICE_BARS_SQL})"

DAILY_RETURNS_SQL = f"""
SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close,
       close / previous_close - 1 AS daily_return
FROM ({BARS_SQL})
QUALIFY previous_close != 0
"""

ROLLING_STATISTICS_SQL = f"""
SELECT ticker, date, close, daily_return, row_number() OVER history AS n,
       lag(daily_return, 1, 0) OVER history AS daily_return_lag1,
       if(n > 3, avg(daily_return) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS daily_return_lag3_avg,
       if(n > 5, avg(daily_return) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS daily_return_lag5_avg,
       if(n >= 5, stddev_samp(daily_return) OVER (history ROWS 4 PRECEDING), 0) AS rolling_volatility_5d,
       if(n >= 10, avg(close) OVER (history ROWS 9 PRECEDING), NULL) AS sma_10,
       if(n >= 50, avg(close) OVER (history ROWS 49 PRECEDING), NULL) AS sma_50,
       greatest(close - lag(close) OVER history, 0) AS gain,
       greatest(lag(close) OVER history - close, 0) AS loss
FROM ({DAILY_RETURNS_SQL})
WINDOW history AS (PARTITION BY ticker ORDER BY date)
"""

INDICATORS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED ({ROLLING_STATISTICS_SQL}),
smoothed AS (
    SELECT ticker, n, close AS ema_10, close AS ema_50, close AS fast, close AS slow,
           0::DOUBLE AS macd_signal, 0::DOUBLE AS gains, 0::DOUBLE AS losses
    FROM days WHERE n = 1
    UNION ALL
    SELECT days.ticker, days.n, ema_10 + (close - ema_10) * 2 / 11, ema_50 + (close - ema_50) * 2 / 51,
           fast + (close - fast) * 2 / 13 AS next_fast, slow + (close - slow) * 2 / 27 AS next_slow,
           macd_signal + (next_fast - next_slow - macd_signal) * 2 / 10,
           (13 * gains + gain) / 14, (13 * losses + loss) / 14
    FROM smoothed JOIN days ON days.ticker = smoothed.ticker AND days.n = smoothed.n + 1
)
SELECT days.*, ema_10, ema_50, 100 * gains / nullif(gains + losses, 0) AS rsi,
       fast - slow AS macd, macd_signal, fast - slow - macd_signal AS macd_hist
FROM days JOIN smoothed USING (ticker, n)
"""

RETURN_LAGS_SQL = f"""
SELECT ticker, date, daily_return_lag1, daily_return_lag3_avg, daily_return_lag5_avg FROM ({ROLLING_STATISTICS_SQL})
"""
ROLLING_VOLATILITY_SQL = (
    f"SELECT ticker, date, rolling_volatility_5d FROM ({ROLLING_STATISTICS_SQL})"
)
SIMPLE_MOVING_AVERAGES_SQL = (
    f"SELECT ticker, date, close, sma_10, sma_50 FROM ({ROLLING_STATISTICS_SQL})"
)
EXPONENTIAL_MOVING_AVERAGES_SQL = (
    f"SELECT ticker, date, close, ema_10, ema_50 FROM ({INDICATORS_SQL})"
)
RELATIVE_STRENGTH_INDEX_SQL = (
    f"SELECT ticker, date, gain, loss, rsi FROM ({INDICATORS_SQL})"
)
MACD_LINES_SQL = (
    f"SELECT ticker, date, macd, macd_signal, macd_hist FROM ({INDICATORS_SQL})"
)

FEATURE_ROW_ATTRITION_SQL = f"""
WITH raw AS (
    SELECT ticker, count(*) AS raw_rows, count(*) FILTER ({IS_VALID_BAR_SQL}) AS usable,
           count(DISTINCT date) FILTER ({IS_VALID_BAR_SQL}) AS bars
    FROM price_bars GROUP BY ticker
)
SELECT ticker, raw_rows, raw_rows - usable AS invalid, usable - bars AS superseded, bars - count(n) AS no_return,
       count(*) FILTER (n < 50) AS warm_up, count(*) FILTER (n >= 50 AND rsi IS NULL) AS no_rsi,
       count(*) FILTER (n >= 50 AND rsi IS NOT NULL) AS feature_rows
FROM raw LEFT JOIN ({INDICATORS_SQL}) USING (ticker)
GROUP BY ticker, raw_rows, usable, bars
"""

PRICE_FAULTS_SQL = f"""
WITH bars AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date) AS session,
           [open, high, low, close] = lag([open, high, low, close]) OVER (PARTITION BY ticker ORDER BY date) AS frozen
    FROM ({BARS_SQL})
),
checked AS (
    SELECT ticker, session, date,
           unnest([if(close IS NULL, 'missing', NULL), if(least(open, high, low, close) <= 0, 'nonpositive', NULL),
                   if(open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high, 'bad_range', NULL),
                   if(frozen, 'frozen', NULL)]) AS fault
    FROM (SELECT ticker, unnest(range(min(session), max(session) + 1)) AS session FROM bars GROUP BY ticker)
    JOIN (SELECT DISTINCT session, date FROM bars) USING (session)
    LEFT JOIN bars USING (ticker, session, date)
)
SELECT ticker, fault, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions
FROM (SELECT *, session - row_number() OVER (PARTITION BY ticker, fault ORDER BY session) AS run FROM checked)
WHERE fault IS NOT NULL GROUP BY ticker, fault, run
"""
