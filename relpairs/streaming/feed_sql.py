"""Reference SQL (DuckDB dialect) for the judgment revision queries."""

_WINNERS = """
winners AS (
  SELECT qid, docid, relevance, judged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY qid, docid
                                 ORDER BY judged_at DESC, received_at DESC, update_id DESC) AS rn
    FROM qrel_updates) WHERE rn = 1
)"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT update_id, qid, docid, relevance,
       judged_at AT TIME ZONE 'UTC' AS judged_at, received_at AT TIME ZONE 'UTC' AS received_at
FROM qrel_updates"""

CURRENT_JUDGMENTS_SQL = f"""
WITH {_WINNERS}
SELECT qid, docid, relevance, judged_at AT TIME ZONE 'UTC' AS judged_at
FROM winners WHERE relevance IS NOT NULL"""

HOURLY_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM qrel_updates
           WHERE epoch_us(received_at) - epoch_us(judged_at) <= 86400000000)
SELECT date_trunc('hour', judged_at AT TIME ZONE 'UTC') AS window_start,
       (count(*) FILTER (WHERE relevance > 0))::BIGINT AS relevant,
       (count(*) FILTER (WHERE relevance <= 0))::BIGINT AS not_relevant,
       (count(*) FILTER (WHERE relevance IS NULL))::BIGINT AS withdrawn
FROM e GROUP BY 1"""

DAILY_DELIVERY_SQL = """
WITH e AS (SELECT DISTINCT * FROM qrel_updates)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(judged_at) > 86400000000))::BIGINT
         AS late_events,
       max(floor((epoch_us(received_at) - epoch_us(judged_at)) / 1000000))::BIGINT AS max_delay_s
FROM e GROUP BY 1"""

CURRENT_POSITIVE_PAIRS_SQL = f"""
WITH {_WINNERS},
clean AS (SELECT qid, min(query) AS query FROM queries WHERE qid IS NOT NULL GROUP BY qid)
SELECT w.qid, w.docid, c.query, w.relevance FROM winners w JOIN clean c ON w.qid = c.qid
WHERE w.relevance > 0"""

MERGED_JUDGMENTS_SQL = f"""
WITH {_WINNERS},
base AS (SELECT qid, docid, max(relevance) AS relevance FROM qrels
         WHERE qid IS NOT NULL AND docid IS NOT NULL AND relevance IS NOT NULL
         GROUP BY qid, docid)
SELECT qid, docid, relevance FROM (
  SELECT coalesce(w.qid, b.qid) AS qid, coalesce(w.docid, b.docid) AS docid,
         CASE WHEN w.qid IS NOT NULL THEN w.relevance ELSE b.relevance END AS relevance
  FROM base b FULL JOIN winners w ON b.qid = w.qid AND b.docid = w.docid)
WHERE relevance IS NOT NULL"""

RELEVANCE_CHANGES_SQL = """
WITH events AS (
  SELECT *, max(judged_at) OVER (PARTITION BY qid, docid ORDER BY received_at, update_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT * FROM qrel_updates)
),
base AS (
  SELECT qid, docid, max(relevance) AS relevance FROM qrels
  WHERE qid IS NOT NULL AND docid IS NOT NULL AND relevance IS NOT NULL GROUP BY qid, docid
),
taken AS (
  SELECT *, lag(relevance) OVER pair AS before, row_number() OVER pair AS place
  FROM events WHERE newest IS NULL OR judged_at >= newest
  WINDOW pair AS (PARTITION BY qid, docid ORDER BY received_at, update_id)
),
changes AS (
  SELECT t.update_id, t.qid, t.docid, CASE WHEN place = 1 THEN b.relevance ELSE before END AS old_relevance,
         t.relevance AS new_relevance, judged_at, received_at
  FROM taken t LEFT JOIN base b ON t.qid = b.qid AND t.docid = b.docid
)
SELECT * FROM changes WHERE old_relevance IS DISTINCT FROM new_relevance"""
