"""Independent DuckDB SQL reference implementations of the exact corpus queries."""

EXACT_DUPLICATES = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 1) + 1),
    lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
  WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
  QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
  SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
  FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
  SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(w), 13) AS width FROM split WHERE is_item AND len(w) > 0),
windows AS (
  SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS place,
    unnest(list_transform(range(1, len(w) - width + 2),
      lambda i: array_to_string(w[i:i + width - 1], ' '))) AS phrase
  FROM split JOIN widths ON NOT is_item OR width = least(len(w), 13)),
hit_words AS (
  SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
  FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item),
hits AS (
  SELECT id, count(DISTINCT place) AS n, count(DISTINCT item) AS items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(items, 0) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * n >= len(w), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""
