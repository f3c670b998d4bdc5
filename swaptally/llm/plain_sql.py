"""DuckDB reference implementations of the queries, limited to what plain SQL can express."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _lower_case(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_LOWER_CASE_WORDS_SQL = (
    f"list_transform({_WORDS_SQL}, lambda word: {_lower_case('word')})"
)

# The full output of `duplicate_groups`, comparing every pair of documents that share a shingle.
DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM (SELECT doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# `language_model_scores` without the model score. DuckDB has no CRC-32, so this requires a `folds`
# table that maps each `doc_id` to its `held_out` flag.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_CASE_WORDS_SQL}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

# `quality_verdicts` without the result of the rule cascade.
QUALITY_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, unnest([run.place, run.place + 1, run.place + 2]) AS place
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, len(words) - 1), lambda i: struct_pack(place := i, three := words[i:i + 2])
        )) AS run
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run.three) > 1
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeats GROUP BY ALL) USING (doc_id)
"""
