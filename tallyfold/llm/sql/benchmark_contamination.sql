-- Every run of words of every document, compared with every window of every item.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, words[start:start + 9] AS phrase
    FROM texts, generate_series(1, greatest(len(words) - 9, 1)) AS s(start)
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, size, unnest(
        [{'start': n, 'phrase': words[n:n + size - 1]} FOR n IN range(1, len(words) - size + 2)],
        max_depth := 2)
    FROM texts, (SELECT DISTINCT len(phrase) AS size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY ALL
