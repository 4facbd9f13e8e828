-- Each run of document words that has the length of some window is looked up among the windows.
WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents
  UNION ALL
  SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
  SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start,
    unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
  FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
), hits AS (
  SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
  FROM runs d JOIN runs i USING (run) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
), found AS (
  SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
