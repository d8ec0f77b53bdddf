WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
), placed AS (
    SELECT
        text_no, doc_id, item, len(words) AS n,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word || ' ', '') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), hits AS (
    SELECT d.doc_id, b.item, d.place + unnest(range(least(b.n, 13))) AS place
    FROM windows d JOIN windows b ON d.word = b.word AND starts_with(d.passage, b.passage)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL AND b.place <= greatest(b.n - 12, 1)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
