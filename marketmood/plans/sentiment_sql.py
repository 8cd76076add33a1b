"""DuckDB SQL equivalents of the queries in :mod:`marketmood.plans.sentiment` that use the saved classifier."""

from marketmood.plans.cleaning_sql import cleaned_sql
from marketmood.plans.collection_sql import ARTICLES_SQL
from marketmood.plans.text_sql import LABELED_CORPUS_SQL

_MEAN_EMBEDDING_SQL = ", ".join(
    f"sum(n * embedding[{dimension}]::DOUBLE) / 100" for dimension in range(1, 101)
)
_LABELS_SQL = "(SELECT unnest(['negative', 'neutral', 'positive']) AS label)"


def scored_sql(source_sql: str) -> str:
    """Build SQL that scores ``processed_text`` with the saved classifier, adding a label and class probabilities."""
    return f"""
    WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_sql})),
    bags AS (
        SELECT row_id, if(word IN (SELECT token FROM model_words), word, '<OOV>') AS token, count(*) AS n
        FROM (SELECT row_id, unnest(list_resize(string_split(processed_text, ' '), 100, '<PAD>')) AS word FROM texts)
        GROUP BY ALL
    ),
    pooled AS (SELECT row_id, [{_MEAN_EMBEDDING_SQL}] AS x FROM bags JOIN model_words USING (token) GROUP BY row_id),
    layers AS (
        SELECT list(u ORDER BY unit) FILTER (unit LIKE 'h%') AS hidden_units,
               list(u ORDER BY unit) FILTER (unit NOT LIKE 'h%') AS output_units
        FROM (SELECT unit, {{weights: weights::DOUBLE[], bias: bias::DOUBLE}} AS u FROM model_units)
    ),
    inputs AS (
        SELECT *, (SELECT hidden_units FROM layers) AS first, (SELECT output_units FROM layers) AS second FROM pooled
    ),
    hidden AS (
        SELECT *, list_transform(first, lambda u: greatest(list_dot_product(u.weights, x) + u.bias, 0)) AS h FROM inputs
    ),
    outputs AS (
        SELECT row_id, list_transform(second, lambda u: exp(list_dot_product(u.weights, h) + u.bias)) AS odds
        FROM hidden
    )
    SELECT texts.* EXCLUDE (row_id),
           ['negative', 'neutral', 'positive'][list_position(odds, list_max(odds))] AS sentiment_label,
           odds[1] / list_sum(odds) AS sentiment_prob_negative, odds[2] / list_sum(odds) AS sentiment_prob_neutral,
           odds[3] / list_sum(odds) AS sentiment_prob_positive
    FROM texts JOIN outputs USING (row_id)
    """


SCORED_NEWS_SQL = scored_sql(cleaned_sql(ARTICLES_SQL, "news_id, date, ticker"))

_SCORED_CORPUS_SQL = scored_sql(LABELED_CORPUS_SQL)

MODEL_METRICS_SQL = f"""
SELECT coalesce(origin, 'all') AS corpus, count(*) AS n, avg((label = sentiment_label)::INT) AS accuracy,
       avg(-ln(greatest(1e-7, CASE label WHEN 'negative' THEN sentiment_prob_negative
                                         WHEN 'neutral' THEN sentiment_prob_neutral
                                         ELSE sentiment_prob_positive END))) AS loss
FROM (SELECT * RENAME (corpus AS origin) FROM ({_SCORED_CORPUS_SQL}))
GROUP BY ROLLUP (origin) HAVING count(*) > 0
"""

CONFUSION_MATRIX_SQL = f"""
SELECT true_label, predicted_label, count(scored.label) AS n
FROM (SELECT label AS true_label, unnest(['negative', 'neutral', 'positive']) AS predicted_label FROM {_LABELS_SQL})
LEFT JOIN ({_SCORED_CORPUS_SQL}) AS scored ON scored.label = true_label AND sentiment_label = predicted_label
GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""
SELECT label, (sum(n) FILTER (true_label = label))::BIGINT AS support,
       (sum(n) FILTER (predicted_label = label))::BIGINT AS n_predicted,
       (sum(n) FILTER (true_label = predicted_label))::BIGINT AS n_correct,
       if(n_predicted = 0, 0, n_correct / n_predicted) AS "precision",
       if(support = 0, 0, n_correct / support) AS recall,
       if(support + n_predicted = 0, 0, 2 * n_correct / (support + n_predicted)) AS f1
FROM {_LABELS_SQL} JOIN ({CONFUSION_MATRIX_SQL}) ON label IN (true_label, predicted_label)
GROUP BY label
"""

CALIBRATION_SQL = f"""
SELECT sentiment_label AS predicted_label, least(floor(confidence * 10), 9)::INT AS band, count(*) AS n,
       avg(confidence) AS mean_confidence, avg((label = sentiment_label)::INT) AS accuracy
FROM (
    SELECT *, greatest(sentiment_prob_negative, sentiment_prob_neutral, sentiment_prob_positive) AS confidence
    FROM ({_SCORED_CORPUS_SQL})
)
GROUP BY predicted_label, band
"""

_SCORED_HEADLINES_SQL = scored_sql(
    cleaned_sql(f"SELECT news_id, headline AS text FROM ({ARTICLES_SQL})", "news_id")
)

HEADLINE_SUMMARY_AGREEMENT_SQL = f"""
SELECT coalesce(headlines.sentiment_label, 'none') AS headline_label,
       coalesce(summaries.sentiment_label, 'none') AS summary_label,
       count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({ARTICLES_SQL})
LEFT JOIN ({_SCORED_HEADLINES_SQL}) AS headlines USING (news_id)
LEFT JOIN ({SCORED_NEWS_SQL}) AS summaries USING (news_id)
GROUP BY headline_label, summary_label
"""

_ARCHIVE_SQL = "SELECT row_number() OVER () AS article, ticker, date, text, sentiment_label AS old_label FROM scored_news"
_SENTIMENT_AGGS_SQL = """
    count(*) AS n, avg(list_position(['negative', 'neutral', 'positive'], sentiment_label) - 2) AS tone,
    avg(sentiment_prob_positive) FILTER (isfinite(sentiment_prob_positive))
        - avg(sentiment_prob_negative) FILTER (isfinite(sentiment_prob_negative)) AS spread
"""
RESCORING_CHANGES_SQL = f"""
SELECT ticker, date, earlier.n AS n_before, coalesce(later.n, 0) AS n_after, coalesce(relabeled, 0) AS n_relabeled,
       earlier.tone AS avg_sentiment_before, later.tone AS avg_sentiment_after,
       earlier.spread AS spread_before, later.spread AS spread_after
FROM (SELECT ticker, date, {_SENTIMENT_AGGS_SQL} FROM scored_news GROUP BY ticker, date) AS earlier
LEFT JOIN (
    SELECT ticker, date, {_SENTIMENT_AGGS_SQL}, count(*) FILTER (sentiment_label IS DISTINCT FROM old_label) AS relabeled
    FROM ({scored_sql(cleaned_sql(_ARCHIVE_SQL, "article, ticker, date, old_label"))}) GROUP BY ticker, date
) AS later USING (ticker, date)
WHERE ticker IS NOT NULL AND date IS NOT NULL
"""
