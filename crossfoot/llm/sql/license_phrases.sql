WITH worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM worded),
places AS (
    SELECT doc_id, position, [word, lead(word) OVER text, lead(word, 2) OVER text] AS ahead,
           CASE WHEN ahead[:2] IS NOT DISTINCT FROM ['cc', 'by'] THEN 'cc-by'
                WHEN ahead IS NOT DISTINCT FROM ['general', 'public', 'license'] THEN 'gpl'
                WHEN ahead IS NOT DISTINCT FROM ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(position) AS first_word, max(position) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
