"""DuckDB SQL for the text cleaning steps, shared by the other ``*_sql`` modules."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def month_sql(timestamp: str) -> str:
    """Build SQL for the UTC year and month of a timestamp."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m')"


def normalized_sql(text: str) -> str:
    """Build SQL that lowercases text and removes URLs, mentions, hashtags, punctuation and digits."""
    result = f"lower(coalesce({text}, ''))"
    for pattern in (
        f"(http|www)[^{WHITESPACE_CHARS}]+",
        r"[@#][\p{L}\p{N}_]+",
        "[[:punct:]]",
        r"\p{Nd}",
    ):
        result = f"regexp_replace({result}, '{pattern}', '', 'g')"
    return result


def tokens_sql(text: str) -> str:
    """Build SQL that tokenizes text into a list, including stop words."""
    spaced = rf"regexp_replace({normalized_sql(text)}, '[«»‘’“”„]', ' \0 ', 'g')"
    is_contraction = "word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')"
    words = f"regexp_extract_all({spaced}, '[^{WHITESPACE_CHARS}]+')"
    return f"flatten(list_transform({words}, lambda word: if({is_contraction}, [word[:3], word[4:]], [word])))"


def content_tokens_sql(source_query: str, key_cols: str) -> str:
    """Build SQL that explodes texts into one row per token with its position (``place``), excluding stop words."""
    return f"""
    SELECT * FROM (
        SELECT {key_cols}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT {key_cols}, {tokens_sql("text")} AS tokens FROM ({source_query}))
    ) WHERE token NOT IN (SELECT word FROM stop_words)
    """


def lemmas_sql(tokens_table: str) -> str:
    """Build SQL that lemmatizes each distinct token in a table, applying the rules from token to lemma."""
    return f"""
    WITH words AS (SELECT DISTINCT token FROM {tokens_table}),
    endings(plural, singular) AS (
        VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
               ('men', 'man'), ('ies', 'y')
    ),
    candidates AS (
        SELECT token, token AS lemma FROM words
        UNION ALL SELECT token, lemma FROM words JOIN irregular_nouns USING (token)
        UNION ALL SELECT token, left(token, length(token) - length(plural)) || singular
        FROM words JOIN endings ON ends_with(token, plural) WHERE token NOT IN (SELECT token FROM irregular_nouns)
    )
    SELECT token, coalesce(first(lemma ORDER BY length(lemma), lemma), token) AS lemma
    FROM words LEFT JOIN (SELECT * FROM candidates SEMI JOIN noun_lemmas USING (lemma)) USING (token)
    GROUP BY token
    """


def cleaned_sql(source_query: str, key_cols: str) -> str:
    """Build SQL that returns ``key_cols`` and ``processed_text``, dropping rows with no tokens after cleaning."""
    return f"""
    WITH occurrences AS MATERIALIZED ({content_tokens_sql(source_query, key_cols)})
    SELECT {key_cols}, string_agg(lemma, ' ' ORDER BY place) AS processed_text
    FROM occurrences JOIN ({lemmas_sql("occurrences")}) USING (token)
    GROUP BY {key_cols}
    """
