"""DuckDB reference queries for the corpus jobs expressible in plain SQL. Tests compare job output against them."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, row_number() OVER () AS place, text FROM documents
    UNION ALL
    SELECT NULL, item_id, true, NULL, text FROM benchmark
), split AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), wanted AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        generate_series(1, greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i : i + 9], ' '))) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), seen AS (
    SELECT place, width, unnest(starts) AS start,
        unnest(list_transform(starts, lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM (
        SELECT place, words, width, generate_series(1, len(words) - width + 1) AS starts
        FROM split, (SELECT DISTINCT width FROM wanted) WHERE NOT is_item
    )
), hits AS (
    SELECT place, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM seen JOIN wanted USING (width, phrase)
), found AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (place) WHERE NOT is_item
"""

DEDUPLICATED_LINES = r"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id NULLS LAST) AS rank, string_split(text, chr(10)) AS parts
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT rank, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM texts
), windows AS (
    SELECT rank, place AS first, lead(place, 2) OVER following AS last,
        bare || chr(10) || lead(bare, 1) OVER following || chr(10) || lead(bare, 2) OVER following AS content
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
    WHERE bare != '' WINDOW following AS (PARTITION BY rank ORDER BY place)
), later AS (
    FROM windows WHERE content IS NOT NULL QUALIFY row_number() OVER (PARTITION BY content ORDER BY rank, first) > 1
), removed AS (
    SELECT *, place - row_number() OVER (PARTITION BY rank ORDER BY place) AS span
    FROM (SELECT DISTINCT rank, unnest(generate_series(first, last)) AS place FROM later)
), rewritten AS (
    SELECT rank, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (span IS NULL), '') AS text,
        count(span) AS n_removed_lines, count(DISTINCT span) AS n_removed_spans
    FROM lines LEFT JOIN removed USING (rank, place) GROUP BY rank
)
SELECT documents.doc_id, rewritten.text, coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(n_removed_spans, 0)::INTEGER AS n_removed_spans
FROM documents
JOIN texts ON documents.doc_id IS NOT DISTINCT FROM texts.doc_id AND documents.text IS NOT DISTINCT FROM texts.text
LEFT JOIN rewritten USING (rank)
"""
