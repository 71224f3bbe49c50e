"""Reference implementations of some reports in :mod:`barloom.llm.queries`, in plain DuckDB SQL for small tables."""

_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
  SELECT coalesce(item_id::varchar, '') AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size
  FROM benchmark WHERE size > 0
), windows AS (
  SELECT item_id, size, unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS words
  FROM items
), places AS (
  SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    AS words
  FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
), hits AS (
  SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
  FROM places JOIN windows ON places.words[1] = windows.words[1] AND places.words[1:size] = windows.words
), findings AS (
  SELECT row_no, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
  sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN findings USING (row_no)
"""

ARCHIVED_PAGES_SQL = """
WITH ranked AS (
  SELECT page_id, coalesce(html, '') AS payload, first_value(page_id) OVER copies AS first_id,
    strlen(payload) >= 100 AND row_number() OVER copies > 1 AS is_revisit
  FROM pages WINDOW copies AS (PARTITION BY html ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
  IF(is_revisit, 'revisit', 'response') AS record_type, IF(is_revisit, first_id, NULL) AS refers_to
FROM ranked
"""
