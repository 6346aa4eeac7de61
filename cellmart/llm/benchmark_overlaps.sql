WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT item, item_id, place, run FROM runs WHERE item IS NOT NULL AND len(run) = least(n_words, 10)
), occurrences AS (
    SELECT d.doc_id, w.item, w.item_id, d.place, d.place - w.place AS shift, len(w.run) AS width,
        d.place - row_number() OVER (PARTITION BY d.doc_id, w.item, d.place - w.place ORDER BY d.place) AS streak
    FROM (
        SELECT doc_id, place, run[:width] AS run FROM runs, (SELECT DISTINCT len(run) AS width FROM windows)
        WHERE item IS NULL AND len(run) >= width
    ) d JOIN windows w USING (run)
), hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + width))))) AS n_hit,
        count(DISTINCT item_id) AS n_items, string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM occurrences
    GROUP BY doc_id
), matches AS (
    SELECT doc_id, max(max(place + width) - min(place)) OVER (PARTITION BY doc_id) AS longest
    FROM occurrences
    GROUP BY doc_id, item, shift, streak
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM worded LEFT JOIN hits USING (doc_id) LEFT JOIN (SELECT DISTINCT * FROM matches) USING (doc_id)
WHERE item IS NULL
