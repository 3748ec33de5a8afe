"""DuckDB equivalents of this package's queries, where they can be expressed in SQL."""

_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS body,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

QUALITY_SIGNALS = rf"""
WITH split AS ({_WORDS_SQL}),
windows AS (
    SELECT doc_id, start, words[start:start + 2] AS run
    FROM split, unnest(range(1, len(words) - 1)) AS places(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM windows, unnest(range(start, start + 3)) AS places(place) GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(string_split(body, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

REPEATED_WORD_REMOVAL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split
),
windows AS (
    SELECT doc_id, place AS start,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed QUALIFY place + 20 <= n_words
),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
