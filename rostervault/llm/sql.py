"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
grams AS (
    SELECT item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))
    ]) AS gram
    FROM items WHERE len(words) > 0
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM grams)) AS tried FROM windows)
    JOIN grams ON gram = array_to_string(ahead[:tried], ' ')
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
