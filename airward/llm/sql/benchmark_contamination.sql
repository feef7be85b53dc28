-- The words of each document that lie in a window of 13 words of a benchmark item, or in a shorter item.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(13, len(words)) AS width
    FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM (
        SELECT doc_id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
        FROM (
            SELECT *, unnest(range(1, len(words) - width + 2)) AS place
            FROM docs, (SELECT DISTINCT width FROM item_windows)
        )
    ) JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
