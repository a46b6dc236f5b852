WITH texts AS (
    SELECT DISTINCT source, coalesce(text, '') AS text FROM documents
), pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, source, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM texts
), words AS (
    SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pages
), runs AS (
    SELECT page, place, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY page ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), covered AS (
    SELECT page, unnest(range(place, place + 8)) AS place
    FROM (SELECT page, place FROM runs QUALIFY count(*) OVER (PARTITION BY page, run) > 1)
), repeats AS (
    SELECT page, count(DISTINCT place) AS repeat_words FROM covered GROUP BY page
), lines AS (
    SELECT *, regexp_replace(lower(line), '\PL+', '', 'g') AS letters
    FROM (SELECT page, source, host_documents, unnest(split(text, chr(10))) AS line FROM pages)
), judged_lines AS (
    SELECT page, line, count(DISTINCT page) OVER (PARTITION BY source, letters) AS holders,
           letters <> '' AND (holders > 100 OR (holders >= 5 AND holders > 0.02 * host_documents))
               AS removed,
           regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM lines
), line_counts AS (
    SELECT page, count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines, sum(length(line)) FILTER (removed) AS lost
    FROM judged_lines
    GROUP BY page
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(pages.text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       len(regexp_extract_all(pages.text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND (lost IS NULL OR length(pages.text) - lost >= greatest(lost, 50)) AS kept,
       n_removed_lines
FROM documents
JOIN pages
  ON documents.source IS NOT DISTINCT FROM pages.source AND coalesce(documents.text, '') = pages.text
JOIN line_counts USING (page)
LEFT JOIN repeats USING (page)
