"""DuckDB SQL equivalents of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_WORD_RUNS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS (
    SELECT row_id, doc_id, place, string_agg(word, ' ') OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeated AS (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
covered AS (SELECT row_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_NORMALIZED_WORDS} AS words FROM documents
),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words FROM benchmark),
item_runs AS (
    SELECT item, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
    WHERE len(words) > 0
),
placed AS (
    SELECT row_id, place, list(word) OVER ahead AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
runs AS (
    SELECT row_id, place, width, array_to_string(words[:width], ' ') AS run
    FROM placed JOIN (SELECT DISTINCT width FROM item_runs) ON width <= len(words)
),
hits AS (
    SELECT row_id, item, unnest(range(place, place + width)) AS place
    FROM runs JOIN item_runs USING (width, run)
),
found AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       found.row_id IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (row_id)
"""
