-- Every run of document words as long as some window is looked up among the windows.
WITH worded AS (
  SELECT is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
), items AS (
  SELECT id AS item_id, words, least(len(words), 13) AS width
  FROM worded WHERE is_item AND len(words) > 0
), windows AS (
  SELECT item_id,
         unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS run
  FROM items
), runs AS (
  SELECT id AS doc_id, width,
         unnest(range(1, len(words) - width + 2)) AS first,
         unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS run
  FROM worded JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
  WHERE NOT is_item
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
        FROM runs JOIN windows USING (run))
  GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
