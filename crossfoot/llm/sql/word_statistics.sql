WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT doc_id, position,
           list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM words
),
repeated AS (FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
repeats AS (SELECT doc_id, count(DISTINCT position + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
