WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT id AS item_id, least(13, len(words)) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(1, len(words) - 12))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
doc_windows AS (
    SELECT id, width, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
          FROM texts WHERE NOT is_item)),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM doc_windows JOIN item_windows USING (width, phrase))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
