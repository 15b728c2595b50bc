WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, source, md5(text) AS content, line,
           regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE line_words > 0
),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS times
    FROM (
        SELECT doc_id, start,
               word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text || ' '
                    || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
        WINDOW text AS (PARTITION BY doc_id ORDER BY start)
    )
    WHERE phrase IS NOT NULL
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE times > 1)
    GROUP BY doc_id
),
lettered AS (
    SELECT *,
           count(DISTINCT content) OVER (PARTITION BY source, letters) AS line_documents,
           count(DISTINCT content) OVER (PARTITION BY source) AS host_documents
    FROM lines
    WHERE regexp_matches(line, '\pL')
),
boilerplate AS (
    SELECT doc_id, count(*) AS lost_lines, sum(line_words)::BIGINT AS lost_words
    FROM lettered
    WHERE line_documents > greatest(4, least(0.005 * host_documents, 1000))
    GROUP BY doc_id
),
line_repeats AS (SELECT doc_id, count(*) - count(DISTINCT line) AS repeated_lines FROM lines GROUP BY doc_id)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost_words >= greatest(10, 0.25 * n_words), true) AS kept,
       coalesce(lost_lines, 0) AS removed_lines,
       coalesce(lost_words, 0) AS removed_words
FROM docs
LEFT JOIN line_repeats USING (doc_id)
LEFT JOIN repeats USING (doc_id)
LEFT JOIN boilerplate USING (doc_id)
