"""DuckDB reference queries for the exact jobs in ``plans``, comparing words instead of hashes."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_ngrams_sql(
    name: str, table: str, key: str, word: str, ngram_size: int
) -> str:
    """Build CTEs for a table's word lists and n-grams; a list under ``ngram_size`` is one n-gram."""
    return f"""
{name}_words AS MATERIALIZED (
    SELECT {key}, coalesce(regexp_extract_all({_LOWERED}, '{word}'), []) AS words FROM {table}
),
{name}_runs AS MATERIALIZED (
    SELECT {key}, place, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM {name}_words)
    WINDOW ahead AS (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    )
    QUALIFY width = {ngram_size} OR place = 1
)"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_word_ngrams_sql("doc", "documents", "doc_id", r"[^\x20\x09-\x0D]+", 5)},
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, run FROM doc_runs),
sizes AS MATERIALIZED (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_CONTAMINATION = f"""
WITH items AS MATERIALIZED (SELECT *, row_number() OVER () AS item FROM benchmark),
{_word_ngrams_sql("doc", "documents", "doc_id", _WORD, 10)},
{_word_ngrams_sql("item", "items", "item", _WORD, 10)},
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item_id,
           unnest(range(d.place, d.place + i.width)) AS place
    FROM (SELECT doc_id, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM doc_words) d
    JOIN item_runs i ON d.word = split_part(i.run, ' ', 1)
     AND array_to_string(d.words[d.place : d.place + i.width - 1], ' ') = i.run
    JOIN items USING (item)
    WHERE i.width < 10
    UNION ALL
    SELECT doc_id, CAST(item_id AS VARCHAR), unnest(range(d.place, d.place + d.width))
    FROM doc_runs d JOIN item_runs USING (run) JOIN items USING (item)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM doc_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
