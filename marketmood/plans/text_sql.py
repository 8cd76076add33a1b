"""DuckDB SQL equivalents of the queries in :mod:`marketmood.plans.text`."""

from marketmood.plans.cleaning_sql import (
    cleaned_sql,
    content_tokens_sql,
    lemmas_sql,
    month_sql,
    normalized_sql,
    tokens_sql,
)
from marketmood.plans.collection_sql import PHRASES_SQL, POSTS_SQL

_NEWS_SUMMARIES_SQL = "SELECT news_id, summary AS text FROM news_feed"
_LABELED_TEXTS_SQL = f"""
SELECT * FROM (
    SELECT 'phrases' AS corpus, phrase_id AS text_id, label, text FROM ({PHRASES_SQL})
    UNION ALL SELECT 'posts', post_id, label, text FROM ({POSTS_SQL})
) WHERE label IN ('negative', 'neutral', 'positive')
"""

NORMALIZED_POSTS_SQL = (
    f"SELECT post_id, {normalized_sql('text')} AS normalized FROM coded_posts"
)

NEWS_TOKENS_SQL = f"""
SELECT news_id, coalesce(kept, []) AS tokens, (len({tokens_sql("summary")}) - len(tokens))::INT AS removed
FROM news_feed LEFT JOIN (
    SELECT news_id, list(token ORDER BY place) AS kept
    FROM ({content_tokens_sql(_NEWS_SUMMARIES_SQL, "news_id")}) GROUP BY news_id
) USING (news_id)
"""

LEMMA_TABLE_SQL = f"""
WITH occurrences AS MATERIALIZED ({content_tokens_sql(_NEWS_SUMMARIES_SQL, "news_id")})
SELECT token, lemma, count(*) AS n FROM occurrences JOIN ({lemmas_sql("occurrences")}) USING (token) GROUP BY ALL
"""

CLEAN_NEWS_TEXT_SQL = cleaned_sql(_NEWS_SUMMARIES_SQL, "news_id")

LABELED_CORPUS_SQL = cleaned_sql(_LABELED_TEXTS_SQL, "corpus, text_id, label")

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_code, n, n / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, label))::INT AS frequency_rank
FROM (SELECT label, count(*) AS n FROM ({LABELED_CORPUS_SQL}) GROUP BY label)
"""

VOCABULARY_SQL = f"""
WITH texts AS (SELECT corpus, text_id, string_split(processed_text, ' ') AS tokens FROM ({LABELED_CORPUS_SQL})),
counted AS (
    SELECT token, count(*) AS n, min((corpus, text_id, place)) AS first_seen
    FROM (SELECT corpus, text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    GROUP BY token
)
SELECT token, (1 + row_number() OVER (ORDER BY n DESC, first_seen))::INT AS token_id, n FROM counted
UNION ALL SELECT '<OOV>', 1, 0
"""

CORPUS_CARDINALITY_SQL = f"""
WITH texts AS MATERIALIZED (SELECT label, string_split(processed_text, ' ') AS tokens FROM ({LABELED_CORPUS_SQL}))
SELECT count(*) AS n_texts, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT token) + 2 FROM (SELECT unnest(tokens) AS token FROM texts)) AS vocab_size,
       count(DISTINCT label) AS n_classes, count(*) FILTER (len(tokens) > 100) AS long_texts
FROM texts
"""

_TRUNCATED_NEWS_TOKENS_SQL = f"""
SELECT news_id, len(tokens) AS n_tokens, unnest(tokens[:100]) AS token, generate_subscripts(tokens[:100], 1) AS place
FROM (SELECT news_id, string_split(processed_text, ' ') AS tokens FROM ({CLEAN_NEWS_TEXT_SQL}))
"""

NEWS_SEQUENCES_SQL = f"""
SELECT news_id, list_resize(list(coalesce(token_id, 1) ORDER BY place), 100, 0) AS token_ids, n_tokens::INT AS n_tokens
FROM ({_TRUNCATED_NEWS_TOKENS_SQL}) LEFT JOIN ({VOCABULARY_SQL}) USING (token)
GROUP BY news_id, n_tokens
"""

VOCABULARY_COVERAGE_SQL = f"""
SELECT {month_sql("received_at")} AS month, count(DISTINCT news_id) AS articles,
       count(DISTINCT news_id) FILTER (n_tokens > 100) AS truncated, count(*) AS seen_tokens,
       count(*) FILTER (known IS NULL) AS unknown_tokens, unknown_tokens / seen_tokens AS unknown_share
FROM ({_TRUNCATED_NEWS_TOKENS_SQL}) JOIN news_feed USING (news_id)
LEFT JOIN (SELECT token, true AS known FROM model_words) USING (token)
GROUP BY month
"""
