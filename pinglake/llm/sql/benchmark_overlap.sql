WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS owner, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT owner, is_item, id, least(len(words), 13) AS width, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT owner, is_item, id, width, place, list(word) OVER (
        PARTITION BY owner ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS gram
    FROM words
), item_windows AS (
    SELECT owner AS item, id AS item_id, place AS item_place, width, gram
    FROM ahead WHERE is_item AND len(gram) = width
), doc_windows AS (
    SELECT owner, place, widths.width, gram[1:widths.width] AS gram
    FROM ahead, (SELECT DISTINCT width FROM item_windows) AS widths
    WHERE NOT is_item
), hits AS (
    -- Consecutive windows at one shift against an item belong to one match.
    SELECT owner, place, width, item, item_id, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY owner, item, shift ORDER BY place) AS run
    FROM doc_windows JOIN item_windows USING (width, gram)
), hit_words AS (
    SELECT owner, item_id, unnest(range(place, place + width)) AS word,
        count(*) OVER (PARTITION BY owner, item, shift, run) + width - 1 AS match_length
    FROM hits
), found AS (
    SELECT owner, count(DISTINCT word) AS hit, max(match_length) AS longest,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY owner
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (owner)
WHERE NOT is_item
