"""DuckDB SQL equivalents of the queries in :mod:`marketmood.plans.forecasting`, excluding model predictions."""

from marketmood.plans.features_sql import FEATURE_TABLE_SQL
from marketmood.plans.sentiment_sql import SCORED_NEWS_SQL

LEDGER_CUTOFFS = ("2024-10-01 00:00:00+00:00", "2024-10-02 00:00:00+00:00", None)


def _features_before_cutoff_sql(cutoff: str) -> str:
    bars_sql = f"SELECT * FROM price_bars WHERE fetched_at < '{cutoff}'"
    received_ids_sql = f"SELECT news_id FROM news_feed WHERE received_at < '{cutoff}'"
    news_sql = f"SELECT *, processed_text AS text FROM scored_feed WHERE news_id IN ({received_ids_sql})"
    return FEATURE_TABLE_SQL.replace("price_bars", f"({bars_sql})").replace(
        "scored_news", f"({news_sql})"
    )


_FEATURES_PER_RUN_SQL = " UNION ALL ".join(
    f"SELECT {run_number} AS run_number, * FROM ({_features_before_cutoff_sql(cutoff or 'infinity')})"
    for run_number, cutoff in enumerate(LEDGER_CUTOFFS, start=1)
)

# The ledger, without ``predicted``, after one run for each of the cutoffs above.
FORECAST_LEDGER_SQL = f"""
WITH scored_feed AS MATERIALIZED ({SCORED_NEWS_SQL}),
seen AS MATERIALIZED ({_FEATURES_PER_RUN_SQL}),
latest AS (SELECT * FROM seen QUALIFY date = max(date) OVER (PARTITION BY run_number, ticker)),
issued AS (SELECT * FROM latest QUALIFY run_number = min(run_number) OVER (PARTITION BY ticker, date))
SELECT issued.ticker, issued.date, issued.run_number, issued.close, issued.sentiment_spread_lag1,
       outcome.date AS target_date, outcome.daily_return AS actual
FROM issued ASOF LEFT JOIN (SELECT * FROM seen WHERE run_number = {len(LEDGER_CUTOFFS)}) AS outcome
    ON issued.ticker = outcome.ticker AND issued.date < outcome.date
"""
