"""DuckDB equivalents of the queries in :mod:`marketmood.llm.queries` that can be expressed in SQL."""

_WORD = r"[^\x20\x09-\x0D]+"


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS found FROM documents)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules(name, prefix, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(address, '://([^/?#]*)', 1)")} AS host,
           regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS address FROM pages)
)
SELECT page_id, host, path, name || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(starts, lambda i: array_to_string(words[i:i + 4], ' '))) AS own
    FROM (
        SELECT doc_id, regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '{_WORD}') AS words,
               range(1, greatest(len(words) - 4, least(len(words), 1)) + 1) AS starts
        FROM documents
    )
),
shingles AS MATERIALIZED (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS here FROM documents UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, any_value(len(own)) AS n_shingles, min(here) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""

WORD_OCCURRENCES_SQL = rf"""
SELECT doc_id, unnest(regexp_extract_all({_ascii_lower_sql("text")}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents
"""

SPELLING_GROUPS_SQL = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({WORD_OCCURRENCES_SQL}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
gapped AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near AS (
    SELECT a.word, b.word AS other FROM gapped AS a JOIN gapped AS b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM gapped UNION SELECT rest, word FROM gapped
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON other = words.word GROUP BY near.word
),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(other_n >= 10 * n, other, NULL) AS form,
           if(other_n >= 10 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
