WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM words
), repeated AS (
    SELECT doc, place, width, words[1:width] AS gram
    FROM ahead, (VALUES (5), (8)) AS widths(width)
    WHERE len(words) >= width
    QUALIFY count(*) OVER (PARTITION BY doc, gram) > 1
), covered AS (
    SELECT doc, count(DISTINCT word) FILTER (width = 8) AS in_windows,
        count(DISTINCT word) FILTER (width = 5) AS in_repeats
    FROM (SELECT doc, width, unnest(range(place, place + width)) AS word FROM repeated)
    GROUP BY doc
), pairs AS (
    -- Consecutive grams that recur at one distance belong to one repeat.
    SELECT a.doc, b.place - a.place AS distance,
        a.place - row_number() OVER (PARTITION BY a.doc, distance ORDER BY a.place) AS run
    FROM repeated AS a JOIN repeated AS b USING (doc, gram)
    WHERE a.width = 5 AND a.place < b.place
), longest AS (
    SELECT doc, max(grams) + 4 AS longest
    FROM (SELECT doc, count(*) AS grams FROM pairs GROUP BY doc, distance, run)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_windows, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(in_repeats, 0) <= n_words
        AND coalesce(longest, 0) <= 200 AS kept,
    coalesce(in_repeats, 0) / greatest(n_words, 1) AS covered_fraction,
    coalesce(longest, 0) AS longest_repeat
FROM docs LEFT JOIN covered USING (doc) LEFT JOIN longest USING (doc)
