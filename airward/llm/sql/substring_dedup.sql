-- What is left of each document without the windows of 35 words that start in more than one place.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n_words FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        AS phrase
    FROM words
), starts AS (
    SELECT doc_id, place, word, place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs
    FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (SELECT * FROM starts QUALIFY NOT bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
