WITH texts AS (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
), words AS (
    SELECT row_no, id, is_item, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS first_word
    FROM texts
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, len(ten) AS width, ten AS wording
    FROM onward WHERE is_item AND len(ten) = least(n_words, 10)
), stretches AS (
    SELECT row_no, first_word, width, ten[:width] AS wording
    FROM onward JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ten)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM stretches JOIN windows USING (width, wording))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
