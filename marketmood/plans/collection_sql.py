"""DuckDB reference queries for :mod:`marketmood.plans.collection`."""

from marketmood.plans.cleaning_sql import WHITESPACE_CHARS, cleaned_sql, month_sql
from marketmood.plans.prices_sql import BARS_SQL

COLLECTED_PRICES_SQL = f"""
SELECT * FROM ({BARS_SQL})
WHERE ticker IN (SELECT ticker FROM watchlist) AND date >= DATE '2020-01-08' AND date < DATE '2025-01-06'
"""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
NEWS_DATES_SQL = rf"""
WITH shaped AS (
    SELECT news_id, trim(datetime, ' ') AS written,
           CASE WHEN regexp_full_match(written, '-?\d+(\.\d+)?') THEN 'epoch'
                WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?')
                THEN 'text' END AS shape
    FROM news_feed
),
dated AS (
    SELECT news_id, shape, floor(try_cast(written AS DOUBLE) / 86400) AS epoch_day,
           CASE WHEN shape = 'epoch' AND abs(epoch_day) < 1e6 THEN DATE '1970-01-01' + epoch_day::INT
                WHEN shape = 'text' THEN try_cast(left(written, 10) AS DATE) END AS day
    FROM shaped
)
SELECT news_id, if(year(day) BETWEEN 1678 AND 2261, shape, 'invalid') AS kind, if(kind = 'invalid', NULL, day) AS date
FROM dated
"""

_IS_WATCHED_SQL = "(related IN (SELECT ticker FROM watchlist) OR NOT EXISTS (SELECT 1 FROM watchlist))"
ARTICLES_SQL = f"""
SELECT news_id, date, nullif(related, '') AS ticker, nullif(headline, '') AS headline, nullif(summary, '') AS text,
       nullif(url, '') AS url, nullif(source, '') AS source
FROM news_feed JOIN ({NEWS_DATES_SQL}) USING (news_id)
WHERE date IS NOT NULL AND {_IS_WATCHED_SQL}
"""

ARTICLES_IN_FEED_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY news_id) AS position, * EXCLUDE (news_id) FROM ({ARTICLES_SQL})
"""

_CSV_FIELD_PATTERN = '(?:"((?:[^"]|"")*)")?((?:[^",][^,]*)?)'
PHRASES_SQL = f"""
WITH bytes AS (SELECT phrase_id, regexp_extract_all(hex(line), '..') AS codes FROM phrase_lines),
lines AS (
    SELECT phrase_id, array_to_string(list_transform(codes, lambda code: chr(('0x' || code)::INT)), '') AS line
    FROM bytes
),
records AS (
    SELECT phrase_id, regexp_extract(line, '^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?$', ['quoted1', 'plain1', 'quoted2', 'plain2']) AS f
    FROM lines WHERE trim(line, ' ') != '' AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?')
)
SELECT phrase_id,
       nullif(regexp_replace(replace(f.quoted1, '""', '"') || f.plain1, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'), '')
           AS label,
       nullif(replace(f.quoted2, '""', '"') || f.plain2, '') AS text
FROM records
"""

POSTS_SQL = """
SELECT post_id, nullif(text, '') AS text,
       CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'neutral' WHEN 2 THEN 'positive' END AS label
FROM coded_posts
"""

COLLECTION_COUNTS_SQL = f"""
SELECT *, rows_in - rows_written AS rows_dropped
FROM (
    SELECT 'prices' AS dataset, (SELECT count(*) FROM price_bars) AS rows_in, count(*) AS rows_written
    FROM ({COLLECTED_PRICES_SQL})
    UNION ALL SELECT 'news', (SELECT count(*) FROM news_feed), count(*) FROM ({ARTICLES_SQL})
    UNION ALL SELECT 'phrases', (SELECT count(*) FROM phrase_lines), count(*) FROM ({PHRASES_SQL})
    UNION ALL SELECT 'posts', (SELECT count(*) FROM coded_posts), count(*) FROM ({POSTS_SQL})
)
"""


def _parse_numeric_column_sql(column_name: str) -> str:
    cell = f"trim(cells[list_position(header, '{column_name}')], ' ')"
    is_decimal = rf"regexp_full_match({cell}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END"


_PRICE_LINES_SQL = rf"""
WITH lines AS (
    SELECT ticker, line_id, string_split(line, ',') AS cells, arg_min(cells, line_id) OVER file AS header,
           max(len(cells)) OVER file AS widest, line_id > min(line_id) OVER file AS is_data
    FROM (SELECT DISTINCT ticker FROM watchlist)
    LEFT JOIN price_file_lines ON file_name = ticker || '_prices.csv' AND line != ''
    WINDOW file AS (PARTITION BY ticker)
)
SELECT line_id, ticker,
       try_cast(regexp_extract(cells[coalesce(list_position(header, 'Date'), 1)], '^(\d{{4}}-\d\d-\d\d)($|[T ])', 1)
                AS DATE) AS date,
       {_parse_numeric_column_sql("Open")} AS open, {_parse_numeric_column_sql("High")} AS high, {_parse_numeric_column_sql("Low")} AS low,
       {_parse_numeric_column_sql("Close")} AS close, {_parse_numeric_column_sql("Volume")} AS volume,
       {_parse_numeric_column_sql("Adj Close")} AS adj_close,
       is_data, open + high + low + close + volume IS NOT NULL AS complete,
       CASE WHEN header IS NULL THEN 'missing'
            WHEN NOT list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume']) THEN 'bad_header'
            WHEN widest > len(header) THEN 'ragged' ELSE 'loaded' END AS status
FROM lines
"""

PRICE_FILE_ROWS_SQL = f"""
SELECT * EXCLUDE (is_data, complete, status) FROM ({_PRICE_LINES_SQL})
WHERE status = 'loaded' AND is_data AND date IS NOT NULL AND complete
"""

PRICE_FILE_AUDIT_SQL = f"""
SELECT ticker, status, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (status = 'loaded' AND is_data AND date IS NULL) AS bad_dates,
       count(*) FILTER (status = 'loaded' AND is_data AND date IS NOT NULL AND NOT complete) AS bad_numbers,
       count(*) FILTER (status = 'loaded' AND is_data AND date IS NOT NULL AND complete) AS kept_rows
FROM ({_PRICE_LINES_SQL}) GROUP BY ticker, status
"""

NEWS_OUTCOMES_SQL = f"""
WITH outcomes AS (
    SELECT {month_sql("received_at")} AS month,
           CASE WHEN date IS NULL THEN 'bad_date' WHEN {_IS_WATCHED_SQL} IS NOT TRUE THEN 'unwatched_ticker'
                WHEN processed_text IS NULL THEN 'empty_text' ELSE 'kept' END AS outcome
    FROM news_feed JOIN ({NEWS_DATES_SQL}) USING (news_id)
    LEFT JOIN ({cleaned_sql("SELECT news_id, summary AS text FROM news_feed", "news_id")}) USING (news_id)
)
SELECT month, outcome, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM outcomes GROUP BY month, outcome
"""
