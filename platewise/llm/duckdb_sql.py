"""DuckDB statements that state what queries of this package return, for tests."""

FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failures AS (
  SELECT t.part, l.quality = 1 AS good, l.toxic = 1 AS toxic,
         [len(words) < 200,
          100 * len(list_distinct(words)) < 50 * len(words),
          100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text),
          regexp_matches(text, '[#$%&*|]'),
          doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM texts t LEFT JOIN labels l USING (doc_id)
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
  SELECT filter_order, step, instr('ABCDE', filter_order[step]) AS place,
         list_transform(range(1, step), lambda k: instr('ABCDE', filter_order[k])) AS earlier
  FROM orders, (SELECT unnest(range(1, 6)) AS step)
), masks AS (
  SELECT part, fails, list_count(list_filter(fails, lambda f: f)) AS n_failed, count(*) AS docs,
         count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM failures GROUP BY ALL
), judged AS (
  SELECT *, fails[place] AS fails_here,
         len(list_filter(earlier, lambda k: fails[k])) > 0 AS gone
  FROM masks, steps
), counted AS (
  SELECT part, filter_order, step, place,
         sum(docs) FILTER (NOT gone AND NOT fails_here) AS kept,
         sum(docs) FILTER (NOT gone AND fails_here) AS removed,
         sum(docs) FILTER (gone AND fails_here) AS redundant,
         sum(docs) FILTER (fails_here AND n_failed = 1) AS unique_fails,
         sum(good) FILTER (NOT gone AND fails_here) AS good_lost,
         sum(toxic) FILTER (NOT gone AND fails_here) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, place), 0)::BIGINT AS shapley
FROM counted
"""
