"""DuckDB SQL equivalents of the queries in :mod:`marketmood.plans.features`."""

from marketmood.operators.features import MODEL_INPUTS
from marketmood.plans.collection_sql import COLLECTED_PRICES_SQL
from marketmood.plans.daily_sql import (
    BARS_WITH_SENTIMENT_SQL,
    INTERACTION_COLUMNS_SQL,
    SENTIMENT_LAGS_SQL,
)
from marketmood.plans.prices_sql import BARS_SQL, INDICATORS_SQL
from marketmood.plans.sentiment_sql import SCORED_NEWS_SQL

_INPUT_COLUMNS_SQL = ", ".join(MODEL_INPUTS)

FEATURE_TABLE_SQL = f"""
SELECT bars.*, daily_return, lags.* EXCLUDE (ticker, date, news_volume_lag1),
       daily_return_lag1, daily_return_lag3_avg, daily_return_lag5_avg, rolling_volatility_5d, news_volume_lag1,
       sma_10, sma_50, ema_10, ema_50, rsi, macd, macd_signal, macd_hist, {INTERACTION_COLUMNS_SQL}
FROM ({BARS_WITH_SENTIMENT_SQL}) AS bars
JOIN ({SENTIMENT_LAGS_SQL}) AS lags USING (ticker, date)
JOIN ({INDICATORS_SQL}) USING (ticker, date)
WHERE sma_50 IS NOT NULL AND rsi IS NOT NULL
"""

FEATURE_DAYS_SQL = f"SELECT ticker, date FROM ({INDICATORS_SQL}) WHERE sma_50 IS NOT NULL AND rsi IS NOT NULL"

FEATURE_MATRIX_SQL = f"SELECT ticker, date, {_INPUT_COLUMNS_SQL}, daily_return AS target FROM ({FEATURE_TABLE_SQL})"

NEXT_DAY_EXAMPLES_SQL = f"""
SELECT ticker, date, {_INPUT_COLUMNS_SQL}, lead(date) OVER history AS target_date, lead(daily_return) OVER history AS target
FROM ({FEATURE_TABLE_SQL})
WINDOW history AS (PARTITION BY ticker ORDER BY date)
QUALIFY target_date IS NOT NULL
"""

HOLDOUT_BY_ROW_SQL = f"""
SELECT ticker, date, row_number() OVER (ORDER BY ticker, date) - 1 AS row_index,
       if(row_index < count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM ({FEATURE_DAYS_SQL})
"""

HOLDOUT_BY_DATE_SQL = f"""
SELECT ticker, date, (dense_rank() OVER (ORDER BY date) - 1)::INT AS date_index,
       if(date_index < count(DISTINCT date) OVER () * 4 // 5, 'train', 'test') AS split
FROM ({FEATURE_DAYS_SQL})
"""


def _folds_sql(indexed_sql: str, index_col: str) -> str:
    return f"""
    SELECT fold, ticker, date, if({index_col} < size - (5 - fold) * (size // 6), 'train', 'test') AS role
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM (SELECT *, max({index_col}) OVER () + 1 AS size FROM ({indexed_sql})))
    WHERE size >= 6 AND {index_col} < size - (4 - fold) * (size // 6)
    """


FOLDS_BY_ROW_SQL = _folds_sql(HOLDOUT_BY_ROW_SQL, "row_index")

FOLDS_BY_DATE_SQL = f"""
SELECT fold, min(date) FILTER (role = 'train') AS train_start, max(date) FILTER (role = 'train') AS train_end,
       min(date) FILTER (role = 'test') AS test_start, max(date) FILTER (role = 'test') AS test_end,
       count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test
FROM ({_folds_sql(HOLDOUT_BY_DATE_SQL, "date_index")}) GROUP BY fold
"""


def _z_score_sql(name: str) -> str:
    stddev_sql = (
        f"SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training"
    )
    return f"({name} - (SELECT avg({name}) FROM training)) / ({stddev_sql}) AS {name}"


STANDARDIZED_FEATURES_SQL = f"""
WITH examples AS MATERIALIZED (SELECT * FROM ({FEATURE_MATRIX_SQL}) JOIN ({HOLDOUT_BY_ROW_SQL}) USING (ticker, date)),
training AS MATERIALIZED (SELECT * FROM examples WHERE split = 'train')
SELECT ticker, date, split, {", ".join(map(_z_score_sql, MODEL_INPUTS))}
FROM examples WHERE EXISTS (SELECT 1 FROM training)
"""

_CORRELATION_COLUMNS = [*MODEL_INPUTS, "daily_return"]
CORRELATION_MATRIX_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT row_id, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS value
    FROM (SELECT *, row_number() OVER () AS row_id FROM ({FEATURE_TABLE_SQL}))
),
measured AS (
    SELECT a.name AS col_a, b.name AS col_b,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY ALL
)
SELECT * FROM (SELECT col_a, unnest({_CORRELATION_COLUMNS}) AS col_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS col_a))
LEFT JOIN measured USING (col_a, col_b)
"""

STAGE_FILE_FEATURES_SQL = f"""
WITH scored_news AS MATERIALIZED (SELECT *, processed_text AS text FROM ({SCORED_NEWS_SQL}))
{FEATURE_TABLE_SQL.replace(BARS_SQL, COLLECTED_PRICES_SQL)}
"""

FEATURE_DRIFT_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT if(split = 'train', 'train', strftime(date, '%Y-%m')) AS month,
           unnest({list(MODEL_INPUTS)}) AS feature, unnest([{_INPUT_COLUMNS_SQL}]) AS value
    FROM ({FEATURE_MATRIX_SQL}) JOIN ({HOLDOUT_BY_DATE_SQL}) USING (ticker, date)
),
deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE month = 'train' GROUP BY feature)
),
shares AS MATERIALIZED (
    SELECT feature, month, bin, count(*) AS n, greatest(avg((own = bin)::INT), 0.0001) AS share
    FROM (
        SELECT *, len(list_filter(edges, lambda edge: value - edge > 1e-9)) AS own, unnest(range(10)) AS bin
        FROM cells JOIN deciles USING (feature)
    ) GROUP BY feature, month, bin
)
SELECT feature, p.month, q.n AS n_train, p.n AS n_month, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p JOIN shares AS q USING (feature, bin)
WHERE p.month != 'train' AND q.month = 'train' GROUP BY ALL
"""


def _use_vintage_tables(sql: str) -> str:
    return sql.replace("price_bars", "vintage_bars").replace(
        "scored_news", "vintage_news"
    )


# A ticker's history is append-only between dates with late-arriving data. Each such interval is a vintage,
# whose point-in-time features are recomputed by treating it as a separate ticker.
INPUTS_AS_KNOWN_SQL = f"""
WITH fetched AS (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS arrived FROM price_bars),
received AS (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS arrived FROM scored_news),
vintages AS MATERIALIZED (
    SELECT *, ticker || '@' || since AS vintage,
           lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY ticker ORDER BY since) AS until
    FROM (
        SELECT ticker, DATE '0001-01-01' AS since FROM fetched
        UNION SELECT ticker, arrived FROM fetched WHERE arrived > date
        UNION SELECT ticker, arrived FROM received WHERE arrived > date
    )
),
vintage_bars AS MATERIALIZED (
    SELECT fetched.* REPLACE (vintage AS ticker) FROM fetched JOIN vintages USING (ticker) WHERE arrived < until
),
vintage_news AS (
    SELECT received.* REPLACE (vintage AS ticker) FROM received JOIN vintages USING (ticker) WHERE arrived < until
),
counted AS (
    SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS known_bars
    FROM ({_use_vintage_tables(BARS_SQL)})
)
SELECT vintages.ticker, rebuilt.date, known_bars, {_INPUT_COLUMNS_SQL}
FROM ({_use_vintage_tables(FEATURE_TABLE_SQL)}) AS rebuilt JOIN counted USING (ticker, date)
JOIN vintages ON rebuilt.ticker = vintage AND rebuilt.date >= since AND rebuilt.date < until
"""
