-- The words of each document that lie in a 13-word window of a benchmark item, or in the whole of a shorter item.
WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[start : start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first_word FROM split WHERE doc_id IS NOT NULL
), following AS (
    SELECT doc_id, first_word,
           list(word) OVER (PARTITION BY doc_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
), document_windows AS (
    SELECT doc_id, first_word, list_aggregate(ahead[1 : width], 'string_agg', ' ') AS passage
    FROM following JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS place
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
