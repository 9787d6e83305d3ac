"""Brute-force DuckDB SQL reference implementations used to cross-check some of the queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           list_distinct([array_to_string(words[i : i + 2], ' ')
                          FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)])
               AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
), held AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc_id AS reached_id FROM docs
    UNION
    SELECT links.doc, reached_id FROM links JOIN reached ON links.other = reached.doc
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc = docs.doc) AS component_id
FROM docs
"""

DEDUPLICATED_SUBSTRINGS = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
